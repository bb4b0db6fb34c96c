"""Expected output schema of each query: the column names, order and types that consumers rely on."""

COLUMNS = {
    "api_outages": """
        endpoint string, started_at timestamp_ntz, ended_at timestamp_ntz, attempts bigint, failures bigint""",
    "api_retry_outcomes": """
        day date, endpoint string, outcome string, calls bigint, attempts bigint, retried_calls bigint,
        rate_limited bigint""",
    "approx_distinct_videos": """
        period string, period_start date, n_rows bigint, approx_videos bigint, approx_channels bigint""",
    "approx_frequent_tags": "tag string, approx_records bigint, total_occurrences bigint",
    "approx_view_quantiles": "category_id string, pct int, records bigint, approx_views bigint",
    "archive_extractions": """
        path string, area string, writes bigint, last_result_id bigint, modified_at timestamp_ntz, entries bigint""",
    "archive_file_names": """
        result_id bigint, channel string, slug string, file_name string, used_fallback boolean, overwritten boolean""",
    "archive_statistics": "scope string, name string, files bigint, channels bigint, last_saved_at timestamp_ntz",
    "backfill_daily_refreshes": """
        video_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, title string, description string,
        duration_seconds bigint, view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string,
        content_type string""",
    "channel_archive_listing": """
        channel string, file_name string, result_id bigint, modified_at timestamp_ntz, videos_count bigint,
        newest_rank int, extractions_count bigint, last_extraction string""",
    "channel_daily_totals": """
        channel_handle string, day date, videos bigint, total_views bigint, total_likes bigint, views_change bigint""",
    "channel_health": """
        channel string, records bigint, valid_share double, silent_hours double, finished_runs bigint,
        success_rate double, quota_units bigint, fresh boolean""",
    "channel_manifest": """
        channel string, channel_handle string, last_extraction string, daily_usage bigint, total_videos bigint,
        total_views bigint, most_viewed_video string, total_extractions bigint,
        extraction_history array<struct<extraction_date:string,videos_count:bigint,file_name:string>>""",
    "channel_manifest_lookup": """
        asked_handle string, found boolean, extractions_count bigint, last_extraction string, total_videos bigint,
        total_views bigint, total_likes bigint, total_comments bigint, average_views bigint,
        most_viewed_video string, oldest string, newest string,
        extraction_history array<struct<extraction_date:string,videos_count:bigint,file_name:string>>""",
    "channel_views_timeline": """
        channel string, point_no int, result_id bigint, extraction_date string, total_videos bigint,
        total_views bigint, views_change bigint""",
    "classify_content": """
        extraction_id bigint, list_pos int, video_id string, duration_seconds bigint, content_type string""",
    "coerce_counts": """
        extraction_id bigint, list_pos int, view_count bigint, like_count bigint, comment_count bigint,
        readable boolean""",
    "content_type_summary": """
        channel_handle string, content_type string, videos bigint, total_seconds bigint, total_views bigint,
        total_likes bigint, total_comments bigint, engagement double, video_share double""",
    "core_completeness": "check_name string, bad_rows bigint, total_records bigint, status string, suite_status string",
    "core_consistency": "check_name string, bad_rows bigint, status string, suite_status string",
    "core_replace": """
        video_id string, title string, description string, published_at string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, channel_id string,
        channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, duration string,
        created_at timestamp_ntz, updated_at timestamp_ntz, action string""",
    "core_upsert": """
        video_id string, title string, description string, published_at string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, channel_id string,
        channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, duration string,
        created_at timestamp_ntz, updated_at timestamp_ntz, action string""",
    "counter_anomalies": """
        extraction_id bigint, list_pos int, video_id string, views bigint, previous_views bigint,
        views_fell boolean, likes_exceed_views boolean, comments_exceed_views boolean""",
    "daily_archive": """
        day date, channel string, file_name string, result_id bigint, saved_at timestamp_ntz, videos_count bigint,
        replaced bigint, day_rank int""",
    "daily_ingest": """
        video_id string, title string, description string, published_at string, duration string, view_count string,
        like_count string, comment_count string, thumbnail_url string, channel_id string, channel_title string,
        tags array<string>, category_id string, default_language string, default_audio_language string,
        channel_handle string, ingested_at timestamp_ntz, action string""",
    "daily_quality_metrics": """
        day date, records bigint, valid_share double, faults bigint, title_share double, description_share double,
        published_at_share double, duration_share double, category_share double, tags_share double,
        max_delay_seconds double""",
    "daily_run_end_to_end": "suite string, check_name string, observed bigint, status string",
    "duplicate_keys": """
        table_name string, video_id string, valid_from timestamp_ntz, extraction_id bigint, n_rows bigint,
        distinct_rows bigint""",
    "export_catalogue_csv": """
        video_id string, title string, description string, published_at string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, channel_id string,
        channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, duration string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "export_staging_snapshots": """
        file_name string, channel_handle string, extraction_date string, total_videos bigint,
        video_ids array<string>""",
    "extract_channel_snapshots": """
        request_id bigint, status string, file_name string, video_ids array<string>, total_videos bigint,
        total_views bigint, quota_used bigint""",
    "extraction_diff": """
        extraction_id bigint, channel_handle string, extracted_at timestamp_ntz, previous_extraction_id bigint,
        added bigint, dropped bigint, kept bigint, retitled bigint, views_gained bigint""",
    "extraction_log": """
        result_id bigint, log_day date, entry_no int, saved_at timestamp_ntz, channel_handle string,
        extraction_date string, videos_count bigint, quota_used bigint, status string""",
    "extraction_statistics": """
        result_id bigint, channel_handle string, total_videos bigint, total_views bigint, total_likes bigint,
        total_comments bigint, average_views bigint, most_viewed_video string, oldest string, newest string""",
    "failure_alerts": """
        run_id bigint, job_name string, task_name string, channel_handle string, failed_at timestamp_ntz,
        attempts bigint, execution_date date, blocked_tasks bigint""",
    "failure_streaks": """
        channel_handle string, job_name string, failed_runs bigint, first_failed_at timestamp_ntz,
        last_failed_at timestamp_ntz, recovered_at timestamp_ntz, escalate boolean""",
    "fetch_cost_accuracy": """
        origin string, estimated_cost bigint, requests bigint, billed_units bigint, cheaper bigint,
        as_estimated bigint, dearer bigint""",
    "fetch_cost_estimates": """
        request_id bigint, list_calls bigint, detail_calls bigint, estimated_cost bigint, used_before bigint,
        quota_available boolean, max_videos_possible bigint""",
    "flatten_items_compact": """
        response_id bigint, item_pos int, request_id bigint, video_id string, title string, published_at string,
        duration string, view_count string, like_count string, comment_count string, description string,
        thumbnail_url string, tags array<string>""",
    "flatten_items_full": """
        response_id bigint, item_pos int, request_id bigint, video_id string, title string, description string,
        published_at string, duration string, view_count bigint, like_count bigint, comment_count bigint,
        thumbnail_url string, channel_id string, channel_title string, tags array<string>, category_id string,
        default_language string, default_audio_language string""",
    "forecast_video_views": """
        video_id string, known_views bigint, target_at timestamp_ntz, actual_views bigint, predicted_views double""",
    "format_checks": "table_name string, check_name string, total_rows bigint, bad_rows bigint, status string",
    "gated_core_load": """
        run_no int, status string, total_records bigint, failed_checks array<string>, records_validated bigint,
        records_saved bigint, total_core_records bigint, alert boolean""",
    "gated_load_by_channel": """
        channel_handle string, status string, total_records bigint, bad_rows bigint, inserted bigint, updated bigint""",
    "history_apply": """
        stored_version_id bigint, video_id string, title string, description string, published_at string,
        duration_seconds bigint, view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string,
        channel_id string, channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, valid_from timestamp_ntz,
        valid_to timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, action string""",
    "history_apply_service": """
        stored_version_id bigint, result_id bigint, list_pos int, video_id string, channel_handle string,
        title string, view_count bigint, like_count bigint, comment_count bigint, valid_from timestamp_ntz,
        valid_to timestamp_ntz""",
    "history_as_of": """
        as_of timestamp_ntz, video_id string, version_id bigint, channel_handle string, title string,
        view_count bigint, like_count bigint, comment_count bigint, content_type string, valid_from timestamp_ntz,
        valid_to timestamp_ntz""",
    "history_change_log": """
        version_id bigint, column_name string, video_id string, changed_at timestamp_ntz, old_value string,
        new_value string""",
    "history_integrity": """
        video_id string, versions bigint, open_versions bigint, undated bigint, backward bigint, gap_pairs bigint,
        overlap_pairs bigint, sound boolean""",
    "history_late_corrections": """
        extraction_id bigint, list_pos int, change string, video_id string, view_count bigint,
        valid_from timestamp_ntz, old_valid_to timestamp_ntz, new_valid_to timestamp_ntz""",
    "history_open_versions": """
        video_id string, version_id bigint, channel_handle string, title string, view_count bigint,
        like_count bigint, comment_count bigint, content_type string, valid_from timestamp_ntz, open_versions bigint""",
    "history_rebuild": """
        video_id string, version_no int, extraction_id bigint, list_pos int, title string, description string,
        duration_seconds bigint, view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string,
        content_type string, tags array<string>, valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "history_repair": """
        version_id bigint, video_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, absorbed bigint,
        end_changed boolean""",
    "latest_snapshot_file": """
        channel string, files bigint, file_name string, modified_at timestamp_ntz, extraction_date string,
        video_ids array<string>""",
    "layer_reconciliation": "video_id string, issue string, versions bigint",
    "learn_video_category": """
        video_id string, category_id string, role string, predicted_category string, confidence double""",
    "legacy_channel_fetch": """
        request_id bigint, list_pos int, channel_handle string, video_id string, title string, published_at string,
        duration string, view_count string, like_count string, comment_count string""",
    "live_api_extraction": """
        request_id bigint, account_id bigint, channel_handle string, status string, attempts bigint,
        quota_used bigint, videos bigint""",
    "load_staging_from_files": """
        video_id string, title string, description string, published_at string, duration string, view_count string,
        like_count string, comment_count string, thumbnail_url string, channel_id string, channel_title string,
        tags array<string>, category_id string, default_language string, default_audio_language string,
        channel_handle string, ingested_at timestamp_ntz, action string""",
    "log_retention": """
        log_day date, entries bigint, last_written_at timestamp_ntz, expired boolean, entries_left bigint""",
    "normalize_published_at": """
        extraction_id bigint, list_pos int, published_at string, normalized string, published_ts timestamp_ntz""",
    "page_fetch_audit": """
        request_id bigint, fetches bigint, used bigint, refetched bigint, unreached bigint, broken boolean""",
    "parse_durations": "extraction_id bigint, list_pos int, duration string, duration_seconds bigint",
    "planned_fetch_costs": """
        channel string, videos bigint, list_calls bigint, detail_calls bigint, estimated_cost bigint,
        account_id bigint, remaining bigint, quota_available boolean""",
    "playlist_page_walk": "request_id bigint, list_pos int, page_no int, video_id string",
    "quality_report": """
        suite string, check_name string, observed bigint, status string, suite_status string, overall_status string""",
    "quarantine_invalid_records": """
        extraction_id bigint, list_pos int, channel_handle string, video_id string, reasons array<string>""",
    "quota_admission": "call_id bigint, account_id bigint, day date, cost bigint, used_before bigint, admitted boolean",
    "quota_by_channel": """
        channel string, endpoint string, calls bigint, units bigint, accounts bigint, unit_share double""",
    "quota_ledger": """
        account_id bigint, day date, daily_usage bigint, remaining bigint, percentage_used double,
        total_usage bigint, status string, max_videos_possible bigint""",
    "quota_outlook": """
        account_id bigint, day date, used_early bigint, projected_usage bigint, at_risk boolean, daily_usage bigint,
        limit_reached boolean""",
    "quota_status": """
        account_id bigint, day date, daily_usage bigint, remaining bigint, percentage_used double,
        total_usage bigint, status string, max_videos_possible bigint""",
    "raw_extraction_append": """
        result_id bigint, extraction_key string, channel_handle string, saved_at timestamp_ntz,
        total_videos_requested bigint, total_videos_retrieved bigint, daily_usage bigint, raw_data string,
        video_ids array<string>""",
    "read_snapshot_files": """
        file_name string, list_pos int, channel_handle string, extraction_date string, video_id string,
        title string, description string, published_at string, duration string, view_count string,
        like_count string, comment_count string, thumbnail_url string, channel_id string, channel_title string,
        tags array<string>, category_id string, default_language string, default_audio_language string""",
    "recent_channel_videos": """
        channel_handle string, recency_rank int, video_id string, title string, published_at string,
        view_count bigint, created_at timestamp_ntz""",
    "reclaimable_storage": "table_name string, part string, folder string, files bigint, bytes bigint",
    "refresh_core_and_history": """
        video_id string, core_action string, history_action string, title string, content_type string,
        view_count bigint, created_at timestamp_ntz, updated_at timestamp_ntz, versions bigint, open_versions bigint""",
    "refresh_retry_after_stop": """
        video_id string, created_at timestamp_ntz, updated_at timestamp_ntz, versions bigint, open_versions bigint,
        last_valid_from timestamp_ntz, last_valid_to timestamp_ntz""",
    "refresh_with_rollback": """
        rule_id bigint, observed_before bigint, observed_candidate bigint, status string, outcome string,
        observed_after bigint""",
    "restore_core_from_history": """
        video_id string, title string, description string, published_at string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, channel_id string,
        channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, duration string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "rule_scan": """
        rule_id bigint, suite string, table_name string, metric string, column_name string, observed bigint,
        status string""",
    "run_metrics": """
        job_name string, day date, runs bigint, succeeded bigint, failed bigint, success_rate double,
        retries bigint, records_saved bigint, avg_seconds double, p95_seconds double, max_seconds double""",
    "run_reports": """
        run_id bigint, job_name string, status string, failed_tasks array<string>, retries bigint,
        records_validated bigint, records_saved bigint, started_at timestamp_ntz, duration_seconds double""",
    "service_channel_requests": """
        request_id bigint, http_status int, videos_retrieved bigint, archived boolean, core_upserts bigint,
        history_inserts bigint""",
    "snapshot_field_types": "field string, json_type string, records bigint, files bigint, first_seen_at timestamp_ntz",
    "snapshot_file_audit": """
        file_name string, name_channel string, name_day string, status string, declared_videos bigint,
        actual_videos bigint, distinct_ids bigint""",
    "staging_merge": """
        video_id string, title string, description string, published_at string, duration string, view_count string,
        like_count string, comment_count string, thumbnail_url string, channel_id string, channel_title string,
        tags array<string>, category_id string, default_language string, default_audio_language string,
        channel_handle string, ingested_at timestamp_ntz, action string""",
    "staging_validation": """
        check_name string, bad_rows bigint, total_records bigint, status string, suite_status string""",
    "standardize_videos": """
        extraction_id bigint, list_pos int, video_id string, title string, description string, published_at string,
        duration_seconds bigint, view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string,
        channel_id string, channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string""",
    "store_row_counts": "table_name string, n_rows bigint, videos bigint, channels bigint, last_write timestamp_ntz",
    "store_service_extractions": """
        result_id bigint, extraction_key string, status string, total_videos bigint, upserted_count bigint,
        inserted_count bigint""",
    "stream_core_upsert": """
        video_id string, title string, description string, published_at string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, channel_id string,
        channel_title string, tags array<string>, category_id string, default_language string,
        default_audio_language string, content_type string, channel_handle string, extracted_at timestamp_ntz,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "stream_files_to_staging": """
        video_id string, title string, description string, published_at string, duration string, view_count string,
        like_count string, comment_count string, thumbnail_url string, channel_id string, channel_title string,
        tags array<string>, category_id string, default_language string, default_audio_language string,
        channel_handle string, ingested_at timestamp_ntz, records_applied bigint""",
    "stream_freshness_gaps": """
        channel_handle string, last_seen_at timestamp_ntz, resumed_at timestamp_ntz, silent_hours double""",
    "stream_history": """
        video_id string, version_no int, title string, description string, duration_seconds bigint,
        view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string, content_type string,
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "stream_quality_windows": """
        window_start timestamp_ntz, records bigint, incomplete bigint, late bigint, alert boolean""",
    "stream_quota_alerts": """
        account_id bigint, day date, level string, call_id bigint, logged_at timestamp_ntz, daily_usage bigint""",
    "tag_statistics": "tag string, videos bigint, channels bigint, total_views bigint, top_video_id string",
    "threshold_profile": "channel_handle string, check_name string, observed double, threshold double, status string",
    "transform_snapshot_files": """
        file_name string, channel_handle string, extraction_date string, status string, total_videos bigint,
        video_ids array<string>, titles array<string>, content_types array<string>, total_seconds bigint""",
    "trending_videos": """
        day date, category_id string, trend_rank int, video_id string, channel_handle string, title string,
        views_gained bigint""",
    "unavailable_videos": """
        video_id string, listed_requests bigint, missed_requests bigint, first_missed_at timestamp_ntz,
        last_missed_at timestamp_ntz, last_returned_at timestamp_ntz""",
    "video_daily_growth": """
        video_id string, day date, channel_handle string, views bigint, days_since int, views_gained bigint,
        views_per_day double, gained_7d bigint""",
    "video_id_batches": "request_id bigint, batch_no int, id_count int, ids string",
    "write_snapshot_envelopes": """
        extraction_id bigint, channel_handle string, extracted_at timestamp_ntz, file_name string,
        total_videos bigint, video_ids array<string>, titles array<string>, view_counts array<string>""",
}
