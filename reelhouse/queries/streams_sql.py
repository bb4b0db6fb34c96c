"""DuckDB batch queries that compute the expected final output of the streaming jobs."""

from reelhouse.queries.history_sql import TRACKED_JSON_EXPR
from reelhouse.queries.operations_sql import ATTEMPTS
from reelhouse.queries.records_sql import (
    DISTINCT_RECORDS,
    STANDARD_COLUMNS_SQL,
    TRACKED_COLUMNS_SQL,
    standardize_sql,
)

_ARRIVAL_WINDOW = "PARTITION BY video_id ORDER BY landed_at, extraction_id, list_pos"

STREAM_CORE_UPSERT = f"""
SELECT {STANDARD_COLUMNS_SQL}, channel_handle, extracted_at,
       min(landed_at) OVER video AS created_at, max(landed_at) OVER video AS updated_at
FROM {standardize_sql(DISTINCT_RECORDS)} WHERE video_id <> '' WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (video ORDER BY extracted_at DESC, extraction_id DESC, list_pos DESC) = 1"""

STREAM_HISTORY = f"""
WITH fresh AS (
    SELECT * FROM {standardize_sql(DISTINCT_RECORDS)} WHERE video_id <> ''
    QUALIFY extracted_at = max(extracted_at) OVER ({_ARRIVAL_WINDOW})
), changes AS (
    SELECT * FROM fresh QUALIFY {TRACKED_JSON_EXPR} IS DISTINCT FROM lag({TRACKED_JSON_EXPR}) OVER ({_ARRIVAL_WINDOW})
)
SELECT video_id, CAST(row_number() OVER ({_ARRIVAL_WINDOW}) AS INT) AS version_no, {TRACKED_COLUMNS_SQL}, extracted_at AS valid_from,
       lead(extracted_at) OVER ({_ARRIVAL_WINDOW}) AS valid_to
FROM changes"""

STREAM_QUALITY_WINDOWS = f"""
SELECT date_trunc('hour', extracted_at) AS window_start, count(*) AS records,
       count(*) FILTER ((video_id <> '' AND title <> '' AND view_count <> '' AND like_count <> '') IS NOT TRUE)
           AS incomplete,
       count(*) FILTER (landed_at > extracted_at + INTERVAL 1 HOUR) AS late, incomplete * 20 > records AS alert
FROM {DISTINCT_RECORDS} GROUP BY window_start"""

STREAM_QUOTA_ALERTS = f"""
WITH running AS (
    SELECT *, CAST(sum(units) OVER (PARTITION BY account_id, day ORDER BY logged_at, call_id, attempt) AS BIGINT)
              AS daily_usage
    FROM {ATTEMPTS}
)
SELECT account_id, day, level, call_id, logged_at, daily_usage
FROM running JOIN (VALUES ('WARNING', 8000), ('LIMIT_REACHED', 10000)) levels(level, mark) ON daily_usage >= mark
QUALIFY row_number() OVER (PARTITION BY account_id, day, level ORDER BY logged_at, call_id, attempt) = 1"""

STREAM_FRESHNESS_GAPS = """
SELECT channel_handle, extracted_at AS last_seen_at,
       lead(extracted_at) OVER (PARTITION BY channel_handle ORDER BY extracted_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMP '2025-04-12')) - epoch_us(extracted_at)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT channel_handle, extracted_at FROM video_snapshots WHERE extracted_at < TIMESTAMP '2025-04-12')
QUALIFY silent_hours > 24"""
