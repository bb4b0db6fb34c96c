"""DuckDB SQL equivalents of the record queries, plus SQL fragments shared with other queries."""


def parse_count_sql(column: str) -> str:
    """Build SQL that parses a count string as an integer: 0 if missing, null if unparseable."""
    return f"""(CASE WHEN coalesce({column}, '') = '' THEN 0
                     WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({column}) AS BIGINT) END)"""


def parse_digits_sql(column: str) -> str:
    """Build SQL that parses a string of 1 to 15 digits as an integer, yielding null for anything else."""
    return f"(CASE WHEN regexp_full_match({column}, '[0-9]{{1,15}}') THEN TRY_CAST({column} AS BIGINT) END)"


def parse_local_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, ignoring its UTC offset; null if unparseable."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d{1,6})?)?"
        r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
    )
    without_offset = (
        rf"replace(regexp_replace({column}, '(Z|[+-]\d\d:\d\d)$', ''), ',', '.')"
    )
    is_parseable = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return (
        f"(CASE WHEN {is_parseable} THEN TRY_CAST({without_offset} AS TIMESTAMP) END)"
    )


def parse_utc_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp and converts it to UTC; null if unparseable."""
    offset_minutes = rf"""CASE WHEN regexp_matches({column}, '[+-]\d\d:\d\d$')
        THEN (TRY_CAST({column}[-5:-4] AS INT) * 60 + TRY_CAST({column}[-2:] AS INT))
             * if({column}[-6] = '-', -1, 1) ELSE 0 END"""
    utc = f"({parse_local_timestamp_sql(column)} - to_minutes({offset_minutes}))"
    return f"(CASE WHEN year({utc}) BETWEEN 1 AND 9999 THEN {utc} END)"


_DECIMAL_PATTERN = r"\d+(?:[.,]\d+)?"
_DURATION_PATTERN = (
    rf"^[+-]?P(?:{_DECIMAL_PATTERN}Y)?(?:{_DECIMAL_PATTERN}M)?(?:({_DECIMAL_PATTERN})W)?(?:({_DECIMAL_PATTERN})D)?"
    rf"(?:T(?:({_DECIMAL_PATTERN})H)?(?:({_DECIMAL_PATTERN})M)?(?:({_DECIMAL_PATTERN})S)?)?$"
)
_UNSIGNED_SECONDS_EXPR = " + ".join(
    f"TRY_CAST('0' || replace(regexp_extract(duration, '{_DURATION_PATTERN}', {group}), ',', '.') AS DECIMAL(26, 11)) * {unit_seconds}"
    for group, unit_seconds in enumerate((604800, 86400, 3600, 60, 1), 1)
)
_DURATION_SECONDS_EXPR = f"""(CASE WHEN {_UNSIGNED_SECONDS_EXPR} < 86400000000000
                     THEN CAST(trunc({_UNSIGNED_SECONDS_EXPR}) AS BIGINT) * if(duration[1] = '-', -1, 1) ELSE 0 END)"""

_NORMALIZED_PUBLISHED_AT_EXPR = f"""coalesce(
    replace(strftime({parse_utc_timestamp_sql("published_at")}, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''), published_at)"""

_CONTENT_TYPE_EXPR = """CASE WHEN lower(title) LIKE '%live%' OR lower(title) LIKE '%premiere%' THEN 'live_or_premiere'
                        WHEN lower(title) LIKE '%#short%' OR duration_seconds < 60 THEN 'short'
                        WHEN duration_seconds >= 1200 THEN 'longform' ELSE 'standard' END"""

HAS_PARSEABLE_COUNTS = " AND ".join(
    f"{parse_count_sql(name)} IS NOT NULL"
    for name in ("view_count", "like_count", "comment_count")
)
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM video_snapshots)"
TRACKED_COLUMNS_SQL = "title, description, duration_seconds, view_count, like_count, comment_count, thumbnail_url, content_type"
STANDARD_COLUMNS_SQL = """video_id, title, description, published_at, duration_seconds, view_count, like_count, comment_count,
    thumbnail_url, channel_id, channel_title, tags, category_id, default_language, default_audio_language,
    content_type"""


def standardize_sql(table: str) -> str:
    """Build SQL that standardizes the raw records with parseable counts, passing other columns through."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"""(SELECT *, {_CONTENT_TYPE_EXPR} AS content_type FROM (
        SELECT * REPLACE (
            regexp_replace(coalesce(title, ''), '^{whitespace}|{whitespace}$', '', 'g') AS title,
            coalesce(description, '') AS description, coalesce({_NORMALIZED_PUBLISHED_AT_EXPR}, '') AS published_at,
            {parse_count_sql("view_count")} AS view_count, {parse_count_sql("like_count")} AS like_count,
            {parse_count_sql("comment_count")} AS comment_count, coalesce(thumbnail_url, '') AS thumbnail_url,
            coalesce(channel_id, '') AS channel_id, coalesce(channel_title, '') AS channel_title,
            coalesce(tags, []) AS tags, coalesce(category_id, '') AS category_id,
            coalesce(default_language, '') AS default_language,
            coalesce(default_audio_language, '') AS default_audio_language
        ), {_DURATION_SECONDS_EXPR} AS duration_seconds
        FROM {table} WHERE {HAS_PARSEABLE_COUNTS}))"""


PARSE_DURATIONS = f"SELECT extraction_id, list_pos, duration, {_DURATION_SECONDS_EXPR} AS duration_seconds FROM {DISTINCT_RECORDS}"

NORMALIZE_PUBLISHED_AT = f"""
SELECT extraction_id, list_pos, published_at, {_NORMALIZED_PUBLISHED_AT_EXPR} AS normalized, {parse_utc_timestamp_sql("published_at")} AS published_ts
FROM {DISTINCT_RECORDS}"""

COERCE_COUNTS = f"""
SELECT extraction_id, list_pos, {parse_count_sql("view_count")} AS view_count, {parse_count_sql("like_count")} AS like_count,
       {parse_count_sql("comment_count")} AS comment_count, {HAS_PARSEABLE_COUNTS} AS readable
FROM {DISTINCT_RECORDS}"""

CLASSIFY_CONTENT = f"""
SELECT extraction_id, list_pos, video_id, duration_seconds, {_CONTENT_TYPE_EXPR} AS content_type
FROM (SELECT *, {_DURATION_SECONDS_EXPR} AS duration_seconds FROM {DISTINCT_RECORDS})"""

STANDARDIZE_VIDEOS = f"SELECT extraction_id, list_pos, {STANDARD_COLUMNS_SQL}, channel_handle FROM {standardize_sql(DISTINCT_RECORDS)}"
