"""Schemas for all input tables, and column groups shared across jobs.

All timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

# Raw video fields returned by the API. All are strings except `tags`, which is an array of strings.
RAW_FIELDS = (
    "video_id",
    "title",
    "description",
    "published_at",
    "duration",
    "view_count",
    "like_count",
    "comment_count",
    "thumbnail_url",
    "channel_id",
    "channel_title",
    "tags",
    "category_id",
    "default_language",
    "default_audio_language",
)

# Fields returned by the on-demand service. An unpaginated fetch returns only the first seven.
SERVICE_FIELDS = (
    "video_id",
    "title",
    "published_at",
    "duration",
    "view_count",
    "like_count",
    "comment_count",
    "description",
    "thumbnail_url",
    "tags",
)
UNPAGINATED_FIELDS = SERVICE_FIELDS[:7]

# Typed fields of a standardized record.
STANDARD_FIELDS = (
    "video_id",
    "title",
    "description",
    "published_at",
    "duration_seconds",
    "view_count",
    "like_count",
    "comment_count",
    "thumbnail_url",
    "channel_id",
    "channel_title",
    "tags",
    "category_id",
    "default_language",
    "default_audio_language",
    "content_type",
)

COUNT_FIELDS = ("view_count", "like_count", "comment_count")

# A record missing any of these fields fails validation.
REQUIRED_FIELDS = ("video_id", "title", "view_count", "like_count")

# Fields whose changes open a new SCD Type 2 version, in scheduled jobs and the service respectively.
TRACKED_FIELDS = (
    "title",
    "description",
    "duration_seconds",
    "view_count",
    "like_count",
    "comment_count",
    "thumbnail_url",
    "content_type",
)
SERVICE_TRACKED_FIELDS = ("title", "view_count", "like_count", "comment_count")

STAGING_COLUMNS = (*RAW_FIELDS, "channel_handle", "ingested_at")
CORE_COLUMNS = (
    *STANDARD_FIELDS,
    "channel_handle",
    "duration",
    "created_at",
    "updated_at",
)
RESULT_COLUMNS = (
    "result_id",
    "saved_at",
    "channel_handle",
    "extraction_date",
    "total_videos_requested",
    "total_videos_retrieved",
    "total_videos",
    "quota_status",
    "videos",
)

# Feed rows with the same RECORD_KEY are duplicates.
RECORD_KEY = ("extraction_id", "list_pos")
EVENT_ORDER = ("extracted_at", *RECORD_KEY)
ARRIVAL_ORDER = ("landed_at", *RECORD_KEY)
# The order in which service results reached the writer.
SAVE_ORDER = ("saved_at", "result_id")

# Preserve microsecond precision and explicit nulls, which the JSON writer drops by default.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# Standard CSV. By default Spark would escape with backslashes, trim values and end a record at any line break.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": JSON_OPTIONS["timestampNTZFormat"],
}

_RAW_FIELDS_DDL = """
    video_id string, title string, description string, published_at string, duration string,
    view_count string, like_count string, comment_count string, thumbnail_url string,
    channel_id string, channel_title string, tags array<string>, category_id string,
    default_language string, default_audio_language string"""

_STANDARD_FIELDS_DDL = """
    video_id string, title string, description string, published_at string, duration_seconds bigint,
    view_count bigint, like_count bigint, comment_count bigint, thumbnail_url string,
    channel_id string, channel_title string, tags array<string>, category_id string,
    default_language string, default_audio_language string, content_type string"""

_THUMBNAIL_TYPE = "struct<url string, width int, height int>"

RAW_VIDEO_TYPE = f"struct<{_RAW_FIELDS_DDL}>"

VIDEO_ITEM_TYPE = f"""struct<
    id string,
    snippet struct<
        title string, published_at string, channel_id string, channel_title string, description string,
        tags array<string>, category_id string, default_language string, default_audio_language string,
        thumbnails struct<medium {_THUMBNAIL_TYPE}, high {_THUMBNAIL_TYPE}>>,
    content_details struct<duration string>,
    statistics struct<view_count string, like_count string, comment_count string>>"""

TABLE_SCHEMAS = {
    "video_snapshots": f"""
        extraction_id bigint, list_pos int, channel_handle string, extracted_at timestamp_ntz,
        landed_at timestamp_ntz, {_RAW_FIELDS_DDL}""",
    "snapshot_files": "file_name string, modified_at timestamp_ntz, body string",
    "service_extractions": """
        result_id bigint, saved_at timestamp_ntz, channel_handle string, extraction_date string,
        total_videos_requested bigint, total_videos_retrieved bigint, total_videos bigint,
        quota_status struct<usage_date string, daily_usage bigint, daily_limit bigint, total_usage bigint>,
        videos array<struct<
            video_id string, title string, published_at string, duration string, view_count string,
            like_count string, comment_count string, description string, thumbnail_url string,
            tags array<string>>>""",
    "fetch_requests": """
        request_id bigint, account_id bigint, requested_at timestamp_ntz, origin string,
        channel_handle string, max_results int, use_pagination boolean, save_to_file boolean,
        save_to_store boolean, uploads_playlist_id string""",
    "playlist_pages": """
        page_fetch_id bigint, request_id bigint, fetched_at timestamp_ntz, page_token string,
        next_page_token string, video_ids array<string>""",
    "video_responses": f"""
        response_id bigint, request_id bigint, fetched_at timestamp_ntz, video_items array<{VIDEO_ITEM_TYPE}>""",
    "api_calls": """
        call_id bigint, attempt int, account_id bigint, request_id bigint, called_at timestamp_ntz,
        endpoint string, n_requests int, http_status int, error_message string, logged_at timestamp_ntz""",
    "staging_videos": f"{_RAW_FIELDS_DDL}, channel_handle string, ingested_at timestamp_ntz",
    "core_videos": f"""
        {_STANDARD_FIELDS_DDL}, channel_handle string, duration string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "video_history": f"""
        version_id bigint, {_STANDARD_FIELDS_DDL}, channel_handle string, duration string,
        valid_from timestamp_ntz, valid_to timestamp_ntz,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "task_runs": """
        task_run_id bigint, run_id bigint, job_name string, channel_handle string, task_name string,
        try_number int, task_state string, started_at timestamp_ntz, ended_at timestamp_ntz,
        n_records bigint""",
    "quality_rules": """
        rule_id bigint, suite string, table_name string, metric string, column_name string,
        comparator string, threshold bigint, valid_min bigint""",
    "api_answers": f"""
        request_id bigint, endpoint string, parameter string, attempt int, http_status int, error_message string,
        uploads_playlist_id string, next_page_token string, video_ids array<string>, video_items array<{VIDEO_ITEM_TYPE}>""",
}
TABLE_SCHEMAS["daily_task_runs"] = TABLE_SCHEMAS["task_runs"]

STORED_TABLES = ("staging_videos", "core_videos", "video_history")
