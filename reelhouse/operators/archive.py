"""Views over the archive of service results.

All views use the archive index (one narrow row per result) and never read the video arrays. A result overwrites an
earlier one with the same channel and file name or, in the daily area, with the same channel and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import names
from reelhouse.functions.timestamps import format_compact_date, utc_day
from reelhouse.operators.keyed import latest, union_by_name, top_n_per_key
from reelhouse.operators.results import (
    to_chunks,
    deduplicate_results,
    get_first_chunks,
    with_archive_names,
)
from reelhouse.operators.skew import HotKeys, find_hot_keys
from reelhouse.operators.timeline import Timeline, row_number, previous
from reelhouse.schemas import SAVE_ORDER

# Maximum number of results retained in a channel's manifest history.
MANIFEST_HISTORY_LIMIT = 50

CHANNEL_FILE_KEY = ("channel", "file_name")
DAILY_FILE_KEY = ("day", "channel")

SUMMARY_COLUMNS = (
    "total_videos",
    "total_views",
    "total_likes",
    "total_comments",
    "average_views",
    "most_viewed_video",
    "oldest",
    "newest",
)

_INDEX_COLUMNS = (
    *SAVE_ORDER,
    "day",
    "channel_handle",
    "channel",
    "slug",
    "file_name",
    "used_fallback",
    "extraction_date",
    "videos_count",
    "quota_status.daily_usage",
    "statistics",
)


def with_archive_metadata(chunks: DataFrame) -> DataFrame:
    """Add the archive names and UTC save day to each result chunk."""
    return with_archive_names(chunks).withColumn("day", utc_day("saved_at"))


def to_index_entries(enriched_chunks: DataFrame) -> DataFrame:
    """Convert chunks with archive metadata to index rows."""
    return get_first_chunks(enriched_chunks).select(*_INDEX_COLUMNS)


def build_index(results: DataFrame) -> DataFrame:
    """Build the deduplicated result index. Video arrays are dropped first, so only narrow rows are shuffled."""
    return deduplicate_results(
        to_index_entries(with_archive_metadata(to_chunks(results)))
    )


def channel_files(index: DataFrame) -> DataFrame:
    """Return the latest result for each channel and file name."""
    return latest(index, CHANNEL_FILE_KEY, SAVE_ORDER)


def resolve_file_names(index: DataFrame) -> DataFrame:
    """Return each result's folder and file name, and whether a later result has `overwritten` it."""
    current_files = channel_files(index).selectExpr("result_id", "true AS kept")
    return index.join(current_files, "result_id", "left").selectExpr(
        "result_id",
        "channel",
        "slug",
        "file_name",
        "used_fallback",
        "kept IS NULL AS overwritten",
    )


def channel_listing(index: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """List each channel's files, ranked newest first, with the channel's file count and last extraction date."""
    files = channel_files(
        index.select(*CHANNEL_FILE_KEY, *SAVE_ORDER, "videos_count", "extraction_date")
    )
    channel_stats = files.groupBy("channel").agg(
        F.count("*").alias("extractions_count"),
        F.max_by("extraction_date", F.struct(*SAVE_ORDER)).alias("last_extraction"),
    )
    ranked = (
        Timeline.of(files, ["channel"], SAVE_ORDER, hot=hot_keys)
        .add(newest_rank=row_number().backward())
        .rows
    )
    return ranked.join(channel_stats, "channel").selectExpr(
        *CHANNEL_FILE_KEY,
        "result_id",
        "saved_at AS modified_at",
        "videos_count",
        "newest_rank",
        "extractions_count",
        "last_extraction",
    )


def daily_listing(daily_files: DataFrame, index: DataFrame) -> DataFrame:
    """List each day's files, ranked newest first, with the number of results each one `replaced`."""
    files = daily_files.select(*DAILY_FILE_KEY, *SAVE_ORDER, "videos_count")
    timeline = Timeline.of(
        files, ["day"], SAVE_ORDER, hot=find_hot_keys(index, ["day"])
    )
    overwrites = index.groupBy(*DAILY_FILE_KEY).agg(F.expr("count(*) - 1 AS replaced"))
    return (
        timeline.add(day_rank=row_number().backward())
        .rows.join(overwrites, list(DAILY_FILE_KEY))
        .select(
            *DAILY_FILE_KEY,
            names.daily_file_name("channel", "day").alias("file_name"),
            "result_id",
            "saved_at",
            "videos_count",
            "replaced",
            "day_rank",
        )
    )


def manifests(
    index: DataFrame, history_limit: int = MANIFEST_HISTORY_LIMIT
) -> DataFrame:
    """Build each channel's manifest: latest result date, quota and summary, plus file count and recent results."""
    recent = top_n_per_key(
        index, ["channel"], [F.desc(name) for name in SAVE_ORDER], history_limit, "age"
    )
    result_summary = F.struct(
        "channel_handle",
        F.col("extraction_date").alias("last_extraction"),
        "daily_usage",
        *[f"statistics.{name}" for name in SUMMARY_COLUMNS],
    )
    entry = F.struct("extraction_date", "videos_count", "file_name").alias("entry")
    summaries = recent.groupBy("channel").agg(
        F.min_by(result_summary, "age").alias("last"),
        F.sort_array(F.collect_list(F.struct("age", entry)), asc=False)["entry"].alias(
            "extraction_history"
        ),
    )
    file_counts = index.groupBy("channel").agg(
        F.count_distinct("file_name").alias("total_extractions")
    )
    return summaries.join(file_counts, "channel").select(
        "channel", "last.*", "total_extractions", "extraction_history"
    )


def look_up_manifests(handles: DataFrame, stored_manifests: DataFrame) -> DataFrame:
    """Look up the manifest for each distinct `asked_handle`, ignoring case only. Unknown handles get `found=false`."""
    distinct_handles = handles.select("asked_handle").distinct()
    return distinct_handles.join(
        stored_manifests, F.lower("asked_handle") == F.col("channel"), "left"
    ).selectExpr(
        "asked_handle",
        "channel IS NOT NULL AS found",
        "zeroifnull(total_extractions) AS extractions_count",
        "last_extraction",
        *SUMMARY_COLUMNS,
        "coalesce(extraction_history, array()) AS extraction_history",
    )


def build_log_entries(
    index: DataFrame, existing_log: DataFrame | None = None
) -> DataFrame:
    """Build log entries for new results, continuing each day's numbering from `existing_log`."""
    entries = Timeline.of(index, ["day"], SAVE_ORDER).add(entry_no=row_number()).rows
    if existing_log is not None:
        # One row per calendar day, so it is safe to broadcast.
        offsets = existing_log.groupBy(F.col("log_day").alias("day")).agg(
            F.max("entry_no").alias("last_no")
        )
        entries = entries.join(F.broadcast(offsets), "day", "left")
        entries = entries.withColumn(
            "entry_no", F.expr("entry_no + zeroifnull(last_no)")
        )
    files_saved = F.struct(
        names.channel_path("channel", "file_name").alias("channel_file"),
        names.daily_path("channel", "day").alias("daily_file"),
        names.manifest_path("channel").alias("manifest_file"),
    )
    return entries.withColumn("files_saved", files_saved).selectExpr(
        "result_id",
        "day AS log_day",
        "entry_no",
        "saved_at",
        "channel_handle",
        "extraction_date",
        "videos_count",
        "zeroifnull(daily_usage) AS quota_used",
        "'success' AS status",
        "files_saved",
    )


def statistics(index: DataFrame) -> DataFrame:
    """Compute the file count, channel count and last save time per channel, per day and overall."""
    channel_stats = index.groupBy("channel").agg(
        F.count_distinct("file_name").alias("files"),
        F.max("saved_at").alias("last_saved_at"),
    )
    daily_stats = index.groupBy("day").agg(
        F.count_distinct("channel").alias("files"),
        F.max("saved_at").alias("last_saved_at"),
    )
    return union_by_name(
        channel_stats.selectExpr(
            "'channel' AS scope",
            "channel AS name",
            "files",
            "1L AS channels",
            "last_saved_at",
        ),
        daily_stats.withColumn("name", format_compact_date("day")).selectExpr(
            "'day' AS scope", "name", "files", "files AS channels", "last_saved_at"
        ),
        channel_stats.selectExpr(
            "'total' AS scope",
            "'all' AS name",
            "zeroifnull(sum(files)) AS files",
            "count(*) AS channels",
            "max(last_saved_at) AS last_saved_at",
        ),
    )


def views_timeline(index: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Compute each channel's total views and their change between consecutive archived files with statistics."""
    totals = index.select(
        *CHANNEL_FILE_KEY,
        *SAVE_ORDER,
        "extraction_date",
        "statistics.total_videos",
        "statistics.total_views",
    )
    timeline = Timeline.of(
        channel_files(totals).where("total_videos IS NOT NULL"),
        ["channel"],
        SAVE_ORDER,
        hot=hot_keys,
    )
    return timeline.add(
        point_no=row_number(), views_before=previous("total_views")
    ).rows.selectExpr(
        "channel",
        "point_no",
        "result_id",
        "extraction_date",
        "total_videos",
        "total_views",
        "try_subtract(total_views, views_before) AS views_change",
    )


def writes_by_path(index: DataFrame) -> DataFrame:
    """Return the write count and the last result written for each logical archive path."""
    paths = F.array(
        names.channel_path("channel", "file_name"),
        names.daily_path("channel", "day"),
        names.manifest_path("channel"),
        names.log_path("day"),
    )
    by_path = index.select(F.explode(paths).alias("path"), *SAVE_ORDER).groupBy("path")
    return by_path.agg(
        F.count("*").alias("writes"), F.max(F.struct(*SAVE_ORDER)).alias("last")
    ).selectExpr(
        "path",
        "substring_index(path, '/', 1) AS area",
        "writes",
        "last.result_id AS last_result_id",
        "last.saved_at AS modified_at",
    )
