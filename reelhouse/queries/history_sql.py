"""DuckDB SQL for the history queries."""

from reelhouse.queries.records_sql import (
    DISTINCT_RECORDS,
    STANDARD_COLUMNS_SQL,
    TRACKED_COLUMNS_SQL,
    standardize_sql,
)

_DATED_VERSIONS = "(SELECT * FROM video_history WHERE video_id IS NOT NULL AND valid_from IS NOT NULL)"
_OUTPUT_COLUMNS = "version_id, channel_handle, title, view_count, like_count, comment_count, content_type, valid_from"
_VERSION_WINDOW = "(PARTITION BY video_id ORDER BY valid_from, version_id)"

# Serialize the tracked columns to a single JSON string for null-safe comparison.
TRACKED_JSON_EXPR = f"CAST(json_array({TRACKED_COLUMNS_SQL}) AS VARCHAR)"


def _rebuild_history_sql(condition: str) -> str:
    window = "(PARTITION BY video_id ORDER BY extracted_at, extraction_id, list_pos)"
    return f"""
    SELECT video_id, CAST(row_number() OVER {window} AS INT) AS version_no, extraction_id, list_pos, {TRACKED_COLUMNS_SQL}, tags,
           extracted_at AS valid_from, lead(extracted_at) OVER {window} AS valid_to
    FROM (SELECT * FROM {standardize_sql(DISTINCT_RECORDS)} WHERE video_id <> '' AND {condition}
          QUALIFY {TRACKED_JSON_EXPR} IS DISTINCT FROM lag({TRACKED_JSON_EXPR}) OVER {window})"""


def _versions_as_of_sql(timestamps_sql: str) -> str:
    return f"""(
    SELECT * FROM (SELECT unnest({timestamps_sql}) AS as_of)
    JOIN {_DATED_VERSIONS} ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, video_id ORDER BY valid_from DESC, version_id DESC) = 1)"""


HISTORY_REBUILD = _rebuild_history_sql("true")

HISTORY_LATE_CORRECTIONS = f"""
SELECT extraction_id, list_pos,
       CASE WHEN o.video_id IS NULL THEN 'added' WHEN n.video_id IS NULL THEN 'removed' ELSE 'reclosed' END AS change,
       coalesce(n.video_id, o.video_id) AS video_id, coalesce(n.view_count, o.view_count) AS view_count,
       coalesce(n.valid_from, o.valid_from) AS valid_from, o.valid_to AS old_valid_to, n.valid_to AS new_valid_to
FROM ({_rebuild_history_sql("landed_at <= extracted_at + INTERVAL 1 HOUR")}) o
FULL JOIN ({HISTORY_REBUILD}) n USING (extraction_id, list_pos)
WHERE o.video_id IS NULL OR n.video_id IS NULL OR o.valid_to IS DISTINCT FROM n.valid_to"""

HISTORY_OPEN_VERSIONS = f"""
SELECT video_id, {_OUTPUT_COLUMNS}, count(*) OVER (PARTITION BY video_id) AS open_versions
FROM video_history WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1"""

HISTORY_AS_OF = f"""
SELECT as_of, video_id, {_OUTPUT_COLUMNS}, valid_to
FROM {_versions_as_of_sql("CAST(['2025-01-15', '2025-02-01', '2025-02-15', '2025-03-01'] AS TIMESTAMP[])")}"""

RESTORE_CORE_FROM_HISTORY = f"""
SELECT {STANDARD_COLUMNS_SQL}, channel_handle, duration,
       (SELECT min(valid_from) FROM video_history h WHERE h.video_id = v.video_id) AS created_at,
       valid_from AS updated_at
FROM {_versions_as_of_sql("[TIMESTAMP '2025-02-15']")} v"""

HISTORY_INTEGRITY = f"""
WITH pairs AS (SELECT version_id, lead(valid_from) OVER {_VERSION_WINDOW} AS next_from FROM {_DATED_VERSIONS})
SELECT video_id, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_versions,
       count(*) FILTER (valid_from IS NULL) AS undated, count(*) FILTER (valid_to < valid_from) AS backward,
       count(*) FILTER (valid_to < next_from) AS gap_pairs,
       count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_pairs,
       open_versions = 1 AND undated = 0 AND backward = 0 AND gap_pairs = 0 AND overlap_pairs = 0 AS sound
FROM video_history LEFT JOIN pairs USING (version_id) WHERE video_id IS NOT NULL GROUP BY video_id"""

HISTORY_CHANGE_LOG = " UNION ALL ".join(
    f"""SELECT version_id, '{name}' AS column_name, video_id, valid_from AS changed_at,
               CAST(lag({name}) OVER {_VERSION_WINDOW} AS VARCHAR) AS old_value, CAST({name} AS VARCHAR) AS new_value
        FROM {_DATED_VERSIONS} QUALIFY row_number() OVER {_VERSION_WINDOW} > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in TRACKED_COLUMNS_SQL.split(", ")
)

HISTORY_REPAIR = f"""
WITH kept AS (
    SELECT version_id, video_id, valid_from, valid_to AS stored_to, row_number() OVER {_VERSION_WINDOW} AS place,
           count(*) OVER (PARTITION BY video_id) AS versions
    FROM {_DATED_VERSIONS} QUALIFY {TRACKED_JSON_EXPR} IS DISTINCT FROM lag({TRACKED_JSON_EXPR}) OVER {_VERSION_WINDOW}
)
SELECT version_id, video_id, valid_from, lead(valid_from) OVER {_VERSION_WINDOW} AS valid_to,
       coalesce(lead(place) OVER {_VERSION_WINDOW}, versions + 1) - place - 1 AS absorbed,
       valid_to IS DISTINCT FROM stored_to AS end_changed
FROM kept"""

CHANNEL_DAILY_TOTALS = f"""
WITH totals AS (
    SELECT channel_handle, CAST(as_of AS DATE) AS day, count(*) AS videos,
           TRY_CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS total_views,
           TRY_CAST(sum(coalesce(like_count, 0)) AS BIGINT) AS total_likes
    FROM {_versions_as_of_sql("generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2025-03-01', INTERVAL 1 DAY)")} GROUP BY ALL
)
SELECT t.*, TRY(t.total_views - y.total_views) AS views_change
FROM totals t LEFT JOIN totals y ON y.channel_handle IS NOT DISTINCT FROM t.channel_handle AND y.day = t.day - 1"""
