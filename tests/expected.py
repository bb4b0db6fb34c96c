"""Expected results for exact queries, computed from reference SQL or a pure-Python reference implementation."""

import duckdb

from reelhouse.queries import (
    analytics_sql,
    extraction_sql,
    files_sql,
    history_sql,
    monitoring_sql,
    operations_sql,
    quality_sql,
    records_sql,
    streams_sql,
)
from reelhouse.schemas import TABLE_SCHEMAS
from tests.brute_force import archive, files, live, loading, requests
from tests.helpers import read_tables

SQL_STATEMENTS = {
    "content_type_summary": analytics_sql.CONTENT_TYPE_SUMMARY,
    "recent_channel_videos": analytics_sql.RECENT_CHANNEL_VIDEOS,
    "tag_statistics": analytics_sql.TAG_STATISTICS,
    "counter_anomalies": analytics_sql.COUNTER_ANOMALIES,
    "extraction_diff": analytics_sql.EXTRACTION_DIFF,
    "video_daily_growth": analytics_sql.VIDEO_DAILY_GROWTH,
    "trending_videos": analytics_sql.TRENDING_VIDEOS,
    "playlist_page_walk": extraction_sql.PLAYLIST_PAGE_WALK,
    "video_id_batches": extraction_sql.VIDEO_ID_BATCHES,
    "flatten_items_full": extraction_sql.FLATTEN_ITEMS_FULL,
    "flatten_items_compact": extraction_sql.FLATTEN_ITEMS_COMPACT,
    "legacy_channel_fetch": extraction_sql.LEGACY_CHANNEL_FETCH,
    "unavailable_videos": extraction_sql.UNAVAILABLE_VIDEOS,
    "export_staging_snapshots": files_sql.EXPORT_STAGING_SNAPSHOTS,
    "export_catalogue_csv": files_sql.EXPORT_CATALOGUE_CSV,
    "history_rebuild": history_sql.HISTORY_REBUILD,
    "history_late_corrections": history_sql.HISTORY_LATE_CORRECTIONS,
    "history_repair": history_sql.HISTORY_REPAIR,
    "restore_core_from_history": history_sql.RESTORE_CORE_FROM_HISTORY,
    "history_open_versions": history_sql.HISTORY_OPEN_VERSIONS,
    "history_as_of": history_sql.HISTORY_AS_OF,
    "history_integrity": history_sql.HISTORY_INTEGRITY,
    "history_change_log": history_sql.HISTORY_CHANGE_LOG,
    "channel_daily_totals": history_sql.CHANNEL_DAILY_TOTALS,
    "api_outages": monitoring_sql.API_OUTAGES,
    "quota_status": monitoring_sql.QUOTA_STATUS,
    "quota_outlook": monitoring_sql.QUOTA_OUTLOOK,
    "fetch_cost_accuracy": monitoring_sql.FETCH_COST_ACCURACY,
    "page_fetch_audit": monitoring_sql.PAGE_FETCH_AUDIT,
    "failure_streaks": monitoring_sql.FAILURE_STREAKS,
    "channel_health": monitoring_sql.CHANNEL_HEALTH,
    "api_retry_outcomes": operations_sql.API_RETRY_OUTCOMES,
    "quota_ledger": operations_sql.QUOTA_LEDGER,
    "fetch_cost_estimates": operations_sql.FETCH_COST_ESTIMATES,
    "planned_fetch_costs": operations_sql.PLANNED_FETCH_COSTS,
    "quota_by_channel": operations_sql.QUOTA_BY_CHANNEL,
    "run_reports": operations_sql.RUN_REPORTS,
    "failure_alerts": operations_sql.FAILURE_ALERTS,
    "run_metrics": operations_sql.RUN_METRICS,
    "core_completeness": quality_sql.CORE_COMPLETENESS,
    "core_consistency": quality_sql.CORE_CONSISTENCY,
    "staging_validation": quality_sql.STAGING_VALIDATION,
    "quarantine_invalid_records": quality_sql.QUARANTINE_INVALID_RECORDS,
    "format_checks": quality_sql.FORMAT_CHECKS,
    "duplicate_keys": quality_sql.DUPLICATE_KEYS,
    "layer_reconciliation": quality_sql.LAYER_RECONCILIATION,
    "store_row_counts": quality_sql.STORE_ROW_COUNTS,
    "threshold_profile": quality_sql.THRESHOLD_PROFILE,
    "daily_quality_metrics": quality_sql.DAILY_QUALITY_METRICS,
    "parse_durations": records_sql.PARSE_DURATIONS,
    "normalize_published_at": records_sql.NORMALIZE_PUBLISHED_AT,
    "coerce_counts": records_sql.COERCE_COUNTS,
    "classify_content": records_sql.CLASSIFY_CONTENT,
    "standardize_videos": records_sql.STANDARDIZE_VIDEOS,
    "stream_core_upsert": streams_sql.STREAM_CORE_UPSERT,
    "stream_history": streams_sql.STREAM_HISTORY,
    "stream_quality_windows": streams_sql.STREAM_QUALITY_WINDOWS,
    "stream_quota_alerts": streams_sql.STREAM_QUOTA_ALERTS,
    "stream_freshness_gaps": streams_sql.STREAM_FRESHNESS_GAPS,
}

BRUTE_FORCE = {
    "extraction_statistics": archive.extraction_statistics,
    "archive_file_names": archive.archive_file_names,
    "channel_archive_listing": archive.channel_archive_listing,
    "archive_statistics": archive.archive_statistics,
    "channel_views_timeline": archive.channel_views_timeline,
    "archive_extractions": archive.archive_extractions,
    "daily_archive": archive.daily_archive,
    "channel_manifest": archive.channel_manifest,
    "channel_manifest_lookup": archive.channel_manifest_lookup,
    "extraction_log": archive.extraction_log,
    "log_retention": archive.log_retention,
    "reclaimable_storage": archive.reclaimable_storage,
    "live_api_extraction": live.live_api_extraction,
    "extract_channel_snapshots": requests.extract_channel_snapshots,
    "daily_ingest": requests.daily_ingest,
    "read_snapshot_files": files.read_snapshot_files,
    "snapshot_file_audit": files.snapshot_file_audit,
    "latest_snapshot_file": files.latest_snapshot_file,
    "snapshot_field_types": files.snapshot_field_types,
    "write_snapshot_envelopes": files.write_snapshot_envelopes,
    "transform_snapshot_files": files.transform_snapshot_files,
    "load_staging_from_files": files.load_staging_from_files,
    "history_apply": loading.history_apply,
    "staging_merge": loading.staging_merge,
    "core_upsert": loading.core_upsert,
    "refresh_core_and_history": loading.refresh_core_and_history,
    "refresh_retry_after_stop": loading.refresh_retry_after_stop,
    "refresh_with_rollback": loading.refresh_with_rollback,
    "gated_core_load": loading.gated_core_load,
    "gated_load_by_channel": loading.gated_load_by_channel,
    "backfill_daily_refreshes": loading.backfill_daily_refreshes,
    "daily_run_end_to_end": loading.daily_run_end_to_end,
    "quota_admission": requests.quota_admission,
    "rule_scan": loading.rule_scan,
    "quality_report": loading.quality_report,
    "raw_extraction_append": requests.raw_extraction_append,
    "core_replace": requests.core_replace,
    "history_apply_service": requests.history_apply_service,
    "store_service_extractions": requests.store_service_extractions,
    "service_channel_requests": requests.service_channel_requests,
    "stream_files_to_staging": files.stream_files_to_staging,
}


def expected_rows(query_name, data_dir):
    if query_name in BRUTE_FORCE:
        return BRUTE_FORCE[query_name](read_tables(data_dir))
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(SQL_STATEMENTS[query_name])
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]
