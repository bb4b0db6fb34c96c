"""Queries that write, read and audit the SCD Type 2 history table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import history_reads
from reelhouse.operators.history import IS_LATE
from reelhouse.operators.standardize import standardize
from reelhouse.plans import history, loads
from reelhouse.queries import FIRST_REFRESH
from reelhouse.schemas import STANDARD_FIELDS
from reelhouse.session import run_in_parallel
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse

AUDIT_TIMESTAMPS = (
    datetime(2025, 1, 15),
    datetime(2025, 2, 1),
    datetime(2025, 2, 15),
    datetime(2025, 3, 1),
)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "video_history")


def history_apply(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Merge staging into the history table and return the full history with each version's action.

    Only a change in a tracked column opens a new version, so reloading unchanged data doesn't grow the history.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "video_history")
    staging = read_input(spark, data_dir, "staging_videos")
    load_result, _ = run_in_parallel(
        spark,
        lambda: loads.load_history(warehouse, standardize(staging), run_time),
        lambda: loads.quarantine_rejected_rows(warehouse, staging, run_time),
    )
    return load_result.rows.select(
        "stored_version_id",
        *STANDARD_FIELDS,
        "channel_handle",
        "valid_from",
        "valid_to",
        "created_at",
        "updated_at",
        "action",
    )


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole history from the feed in event-time order.

    Unlike the stored history, the result doesn't depend on when records landed or refreshes ran.
    """
    return history.rebuild_history(
        Warehouse.scratch(spark), read_input(spark, data_dir, "video_snapshots")
    )


def history_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from on-time records, merge in late-arriving records and return the changed versions.

    This tells consumers of the previous history which of their results are no longer valid.
    """
    warehouse = Warehouse.scratch(spark)
    feed = read_input(spark, data_dir, "video_snapshots")
    history.rebuild_history(warehouse, feed.where(f"NOT {IS_LATE}"))
    return history.correct_history(warehouse, feed, feed.where(IS_LATE))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history, close its gaps and return the remaining versions with their updated `valid_to`.

    Each video then has exactly one version at any time since its first, as point-in-time queries require.
    """
    repaired = history.repair_history(
        Warehouse.scratch(spark).adopt(data_dir, "video_history")
    )
    return repaired.select(
        "version_id", "video_id", "valid_from", "valid_to", "absorbed", "end_changed"
    )


def restore_core_from_history(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 2, 15)
) -> DataFrame:
    """Restore the core table to a point in time from the history and return the restored table.

    This reverts a bad load that was detected too late for a rollback.
    """
    return history.restore_core(
        Warehouse.scratch(spark).adopt(data_dir, "core_videos", "video_history"), as_of
    )


def history_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each video."""
    return history_reads.open_versions(_read_history(spark, data_dir))


def history_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = AUDIT_TIMESTAMPS,
) -> DataFrame:
    """Return the catalogue as of each given timestamp."""
    return history_reads.as_of(_read_history(spark, data_dir), timestamps)


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's open versions, gaps, overlaps and invalid intervals.

    Use this to decide whether a stored history needs repair.
    """
    return history_reads.check_history_integrity(_read_history(spark, data_dir))


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to a tracked column with its timestamp, old value and new value.

    This answers questions such as "when was this video retitled?" without comparing versions manually.
    """
    return history_reads.build_change_log(_read_history(spark, data_dir))


def channel_daily_totals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 2),
    end_date: date = date(2025, 3, 1),
) -> DataFrame:
    """Return each channel's video count, total views and total likes at the start of each day.

    The core table holds only current state, so past totals must come from the history.
    """
    return history_reads.channel_daily_totals(
        _read_history(spark, data_dir), start_date, end_date
    )
