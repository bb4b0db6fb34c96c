"""Build and parse the logical names of snapshot files and archive entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import format_compact_date, format_compact_timestamp

_SNAPSHOT_NAME_PATTERN = r"(?s)\Avideo_data_(.+)_(\d{8})_\d{6}\.json\z"


def snapshot_file_name(handle: Column | str, timestamp: Column | str) -> Column:
    """Build the file name `video_data_{handle}_{YYYYMMDD_HHMMSS}.json`."""
    return F.concat(
        F.lit("video_data_"), extraction_key(handle, timestamp), F.lit(".json")
    )


def snapshot_channel(file_name: Column | str) -> Column:
    """Extract the channel from a snapshot file name, or return null if the name doesn't match the pattern."""
    return F.nullif(F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 1), F.lit(""))


def snapshot_day(file_name: Column | str) -> Column:
    """Extract the YYYYMMDD date from a snapshot file name, or return null if the name doesn't match the pattern."""
    return F.nullif(F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 2), F.lit(""))


def extraction_key(handle: Column | str, timestamp: Column | str) -> Column:
    """Build `{handle}_{YYYYMMDD_HHMMSS}`, using 'unknown' for a null handle. Keys can collide within a second."""
    return F.concat(
        F.coalesce(handle, F.lit("unknown")),
        F.lit("_"),
        format_compact_timestamp(timestamp),
    )


def channel_slug(handle: Column | str) -> Column:
    """Slugify a handle: keep only Unicode letters, numbers, '-' and '_', then lowercase."""
    return F.lower(F.regexp_replace(handle, r"[^\p{L}\p{N}_-]", ""))


def archive_file_name(slug: Column | str, timestamp: Column | str) -> Column:
    """Build the file name `{slug}_{YYYYMMDD_HHMMSS}_data.json`."""
    return F.concat(extraction_key(slug, timestamp), F.lit("_data.json"))


def daily_file_name(channel: Column | str, timestamp: Column | str) -> Column:
    """Build the file name `extraction_{YYYYMMDD}_{channel}.json`."""
    return F.concat(
        F.lit("extraction_"),
        format_compact_date(timestamp),
        F.lit("_"),
        channel,
        F.lit(".json"),
    )


def channel_path(channel: Column | str, file_name: Column | str) -> Column:
    """Build the archive path for a result in its channel's directory."""
    return F.concat(F.lit("channels/"), channel, F.lit("/"), file_name)


def daily_path(channel: Column | str, timestamp: Column | str) -> Column:
    """Build the archive path for a channel's latest result of the day."""
    return F.concat(F.lit("daily_extractions/"), daily_file_name(channel, timestamp))


def manifest_path(channel: Column | str) -> Column:
    """Build the archive path for a channel's manifest."""
    return F.concat(F.lit("metadata/"), channel, F.lit("_metadata.json"))


def log_path(timestamp: Column | str) -> Column:
    """Build the archive path for a daily log."""
    return F.concat(
        F.lit("logs/extractions_"), format_compact_date(timestamp), F.lit(".json")
    )
