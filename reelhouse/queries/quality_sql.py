"""DuckDB SQL equivalents of the built-in data quality checks."""

from reelhouse.queries.history_sql import TRACKED_JSON_EXPR
from reelhouse.queries.records_sql import (
    HAS_PARSEABLE_COUNTS,
    DISTINCT_RECORDS,
    parse_count_sql,
)

_REQUIRED_FIELDS = ("video_id", "title", "view_count", "like_count")
_VIOLATION_PREDICATES = {
    **{f"missing_{name}": f"coalesce({name}, '') = ''" for name in _REQUIRED_FIELDS},
    **{
        f"negative_{name}": f"{parse_count_sql(name)} < 0"
        for name in ("view_count", "like_count")
    },
}
_VIOLATION_LABELS = ", ".join(
    f"if({predicate}, '{name}', NULL)"
    for name, predicate in _VIOLATION_PREDICATES.items()
)
REJECTION_REASONS_EXPR = f"list_sort(list_distinct([{_VIOLATION_LABELS}, if({HAS_PARSEABLE_COUNTS}, NULL, 'unreadable_count')]))"
_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def _check_suite_sql(table: str, count_exprs: dict[str, str]) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST({count_expr} AS BIGINT) AS bad_rows, count(*) AS total_records FROM {table}"
        for name, count_expr in count_exprs.items()
    )
    return f"""SELECT *, if(bad_rows > 0, 'FAILED', 'PASSED') AS status,
                      if(max(bad_rows) OVER () > 0, 'FAILED', 'PASSED') AS suite_status FROM ({union_sql})"""


CORE_COMPLETENESS = _check_suite_sql(
    "core_videos",
    {
        **{
            f"missing_{name}": f"count(*) FILTER (coalesce({name}, '') = '')"
            for name in ("video_id", "title", "published_at")
        },
        "missing_view_count": "count(*) - count(view_count)",
        "duplicate_video_id": "(SELECT count(*) FROM (SELECT 1 FROM core_videos GROUP BY video_id HAVING count(*) > 1))",
    },
)

_CONSISTENCY_SUITE = _check_suite_sql(
    "core_videos",
    {
        "invalid_view_count": "count(*) FILTER (view_count < 0)",
        "invalid_published_at": f"count(*) FILTER (regexp_matches(published_at, '^{_ISO_DATETIME_PATTERN}') IS NOT TRUE)",
        "negative_duration": "count(*) FILTER (duration_seconds < 0)",
    },
)
CORE_CONSISTENCY = f"SELECT * EXCLUDE (total_records) FROM ({_CONSISTENCY_SUITE})"

STAGING_VALIDATION = _check_suite_sql(
    "staging_videos",
    {
        "not_empty": "count(*) = 0",
        **{
            name: f"count(*) FILTER ({predicate})"
            for name, predicate in _VIOLATION_PREDICATES.items()
        },
    },
)

_FORMAT_VIOLATION_COUNTS = {
    "video_id_length": "count(*) FILTER ((length(video_id) BETWEEN 1 AND 20) IS NOT TRUE)",
    "published_at_utc": rf"count(*) FILTER (regexp_full_match(published_at, '{_ISO_DATETIME_PATTERN}(\.\d+)?Z') IS NOT TRUE)",
}
FORMAT_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, check_name, total_records AS total_rows, bad_rows, status
        FROM ({_check_suite_sql(DISTINCT_RECORDS if table == "video_snapshots" else table, _FORMAT_VIOLATION_COUNTS)})"""
    for table in ("video_snapshots", "staging_videos", "core_videos", "video_history")
)

QUARANTINE_INVALID_RECORDS = f"""
SELECT extraction_id, list_pos, channel_handle, video_id, {REJECTION_REASONS_EXPR} AS reasons FROM {DISTINCT_RECORDS} WHERE len(reasons) > 0"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, video_id, CAST({valid_from} AS TIMESTAMP) AS valid_from,
               CAST({extraction_id} AS BIGINT) AS extraction_id, count(*) AS n_rows, count(DISTINCT t) AS distinct_rows
        FROM {table} t GROUP BY ALL HAVING count(*) > 1"""
    for table, valid_from, extraction_id in (
        ("staging_videos", "NULL", "NULL"),
        ("core_videos", "NULL", "NULL"),
        ("video_history", "valid_from", "NULL"),
        ("video_snapshots", "NULL", "extraction_id"),
    )
)

STORE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT video_id) AS videos,
               count(DISTINCT channel_handle) AS channels, max({timestamp_col}) AS last_write FROM {table}"""
    for table, timestamp_col in (
        ("staging_videos", "ingested_at"),
        ("core_videos", "updated_at"),
        ("video_history", "updated_at"),
    )
)

LAYER_RECONCILIATION = f"""
WITH newest AS (
    SELECT video_id, {TRACKED_JSON_EXPR} AS version_text FROM video_history WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1
), issues AS (
    SELECT video_id, 'not_in_core' AS issue FROM staging_videos ANTI JOIN core_videos USING (video_id)
    UNION ALL SELECT video_id, 'not_in_staging' FROM core_videos ANTI JOIN staging_videos USING (video_id)
    UNION ALL SELECT video_id, 'stale_core' FROM core_videos JOIN staging_videos USING (video_id)
              WHERE ingested_at > updated_at
    UNION ALL SELECT DISTINCT video_id, 'orphan_history' FROM video_history ANTI JOIN core_videos USING (video_id)
    UNION ALL SELECT video_id, 'no_open_version' FROM core_videos ANTI JOIN newest USING (video_id)
    UNION ALL SELECT video_id, 'history_differs' FROM core_videos JOIN newest USING (video_id)
              WHERE {TRACKED_JSON_EXPR} <> version_text
)
SELECT *, (SELECT count(*) FROM video_history h WHERE h.video_id = issues.video_id) AS versions
FROM issues WHERE video_id IS NOT NULL"""

THRESHOLD_PROFILE = f"""
WITH observed AS (
    SELECT channel_handle, CAST(count(*) AS DOUBLE) AS n,
           100 * (count(*) - least({", ".join(f"count({name})" for name in _REQUIRED_FIELDS)})) / count(*) AS null_pct,
           100 * (count(*) - count(DISTINCT (extraction_id, video_id))) / count(*) AS duplicate_pct,
           (epoch_us(TIMESTAMP '2025-04-12') - epoch_us(max(extracted_at))) / 3.6e9 AS age
    FROM video_snapshots GROUP BY ALL
), checks AS (
    SELECT channel_handle, 'min_records' AS check_name, n AS observed, 1 AS threshold, n >= 1 AS passed FROM observed
    UNION ALL SELECT channel_handle, 'max_null_percentage', null_pct, 5, null_pct <= 5 FROM observed
    UNION ALL SELECT channel_handle, 'max_duplicate_percentage', duplicate_pct, 0, duplicate_pct <= 0 FROM observed
    UNION ALL SELECT channel_handle, 'freshness_hours', age, 24, age <= 24 FROM observed
)
SELECT channel_handle, check_name, observed, CAST(threshold AS DOUBLE) AS threshold,
       if(passed, 'PASSED', 'FAILED') AS status
FROM checks"""

DAILY_QUALITY_METRICS = f"""
SELECT CAST(extracted_at AS DATE) AS day, count(*) AS records,
       count(*) FILTER (len(reasons) = 0) / count(*) AS valid_share,
       CAST(sum(len(reasons)) AS BIGINT) AS faults, count(nullif(title, '')) / count(*) AS title_share,
       count(nullif(description, '')) / count(*) AS description_share,
       count(nullif(published_at, '')) / count(*) AS published_at_share,
       count(nullif(duration, '')) / count(*) AS duration_share,
       count(nullif(category_id, '')) / count(*) AS category_share,
       count(*) FILTER (len(tags) > 0) / count(*) AS tags_share,
       max(epoch_us(landed_at) - epoch_us(extracted_at)) / 1e6 AS max_delay_seconds
FROM (SELECT *, {REJECTION_REASONS_EXPR} AS reasons FROM {DISTINCT_RECORDS}) GROUP BY ALL"""
