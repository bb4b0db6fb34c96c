"""Queries on the service result archive: file names, statistics, listings, manifests and logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import archive
from reelhouse.operators.skew import HotKeys, find_hot_keys
from reelhouse.plans.archive import AREAS, LOG_RETENTION_DAYS, Archive
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "service_extractions")


def _build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.build_index(_read_results(spark, data_dir))


def _find_hot_channels(spark: SparkSession, data_dir: str) -> HotKeys:
    return find_hot_keys(
        _read_results(spark, data_dir).select(
            F.lower("channel_handle").alias("channel")
        ),
        ["channel"],
    )


def _write_archive(
    spark: SparkSession, data_dir: str, areas: Sequence[str] = AREAS
) -> Archive:
    result_archive = Archive(Warehouse.scratch(spark), areas)
    result_archive.save(_read_results(spark, data_dir))
    return result_archive


def extraction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, average views, most viewed title and publication range for each parseable result with videos.

    The archive stores these statistics with each result so they can be read without loading its videos.
    """
    return (
        _build_index(spark, data_dir)
        .where("statistics IS NOT NULL")
        .select("result_id", "channel_handle", "statistics.*")
    )


def archive_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's archive folder and file name, and whether a later result overwrites it.

    File names only have second precision, so this shows which results are lost to collisions in the channel folders.
    """
    return archive.resolve_file_names(_build_index(spark, data_dir))


def channel_archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each channel's archived files, newest first, with the summary values from its manifest."""
    return archive.channel_listing(
        _build_index(spark, data_dir), _find_hot_channels(spark, data_dir)
    )


def archive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's file count, channel count and last save time per channel, per day and overall."""
    return archive.statistics(_build_index(spark, data_dir))


def channel_views_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's total views across consecutive archived results."""
    return archive.views_timeline(
        _build_index(spark, data_dir), _find_hot_channels(spark, data_dir)
    )


def archive_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all results to all four archive areas and return one row per logical path.

    Each area serves a different access pattern: channel history, daily state, channel summary or daily activity.
    """
    return _write_archive(spark, data_dir).inventory()


def daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest result per channel and day, and list each day's files, newest first.

    Each day can then be read independently, with one document per channel.
    """
    return _write_archive(spark, data_dir, ["daily_extractions"]).daily_listing()


def channel_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest per channel with its latest result, file count and last 50 results.

    The manifest shows what is stored for a channel without having to list the archive.
    """
    return (
        _write_archive(spark, data_dir, ["metadata"])
        .manifests.read()
        .select(
            "channel",
            "channel_handle",
            "last_extraction",
            "daily_usage",
            "total_videos",
            "total_views",
            "most_viewed_video",
            "total_extractions",
            "extraction_history",
        )
    )


def channel_manifest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all results, then look up the summary and last 50 results for each requested handle.

    The lookup ignores case but not `@` or spaces, so `found` also shows which callers would get an "unknown" response.
    """
    handles = read_input(spark, data_dir, "fetch_requests").selectExpr(
        "channel_handle AS asked_handle"
    )
    return _write_archive(spark, data_dir).look_up(handles)


def extraction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each result to its daily log and read the entries back.

    Unlike archive files, log entries are never overwritten, so the log is a complete record of activity.
    """
    return _write_archive(spark, data_dir, ["logs"]).log.read().drop("files_saved")


def log_retention(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 4, 12, 12),
    days_to_keep: int = LOG_RETENTION_DAYS,
) -> DataFrame:
    """Write the daily logs, expire the old ones and return each day's entry count before and after.

    Each daily log is retained or expired as a whole, based on its last write time.
    """
    return _write_archive(spark, data_dir, ["logs"]).expire_logs(run_time, days_to_keep)


def reclaimable_storage(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 4, 12, 12),
    days_to_keep: int = LOG_RETENTION_DAYS,
) -> DataFrame:
    """Archive all results, expire old logs and list the folders no table references, with file and byte counts.

    Jobs never delete table files. Use this list for storage lifecycle rules or manual cleanup.
    """
    result_archive = _write_archive(spark, data_dir)
    result_archive.expire_logs(run_time, days_to_keep)
    return result_archive.warehouse.reclaimable()
