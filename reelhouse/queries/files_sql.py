"""DuckDB SQL for the staging and core table exports."""

EXPORT_STAGING_SNAPSHOTS = """
SELECT coalesce('staging_' || channel_handle, 'unassigned_unknown') || '_20250301_000000_' || sheet_no || '.json'
           AS file_name,
       channel_handle, '2025-03-01T00:00:00Z' AS extraction_date, count(*) AS total_videos,
       list(video_id ORDER BY video_id NULLS FIRST) AS video_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY channel_handle ORDER BY video_id NULLS FIRST) - 1) // 10000 AS sheet_no
      FROM staging_videos)
GROUP BY channel_handle, sheet_no"""

_TEXT_COLUMNS = (
    "video_id",
    "title",
    "description",
    "published_at",
    "thumbnail_url",
    "channel_id",
    "channel_title",
    "category_id",
    "default_language",
    "default_audio_language",
    "content_type",
    "channel_handle",
    "duration",
)

EXPORT_CATALOGUE_CSV = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM core_videos"""
