"""Scheduled loads of the staging, core and history tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.standardize import standardize
from reelhouse.plans import gated, loads, refresh
from reelhouse.plans.backfill import backfill
from reelhouse.plans.daily import run_daily_pipeline
from reelhouse.plans.drills import run_refresh_recovery_drill
from reelhouse.queries import FIRST_REFRESH
from reelhouse.schemas import TRACKED_FIELDS
from reelhouse.session import run_in_parallel
from reelhouse.sources.inputs import input_path, read_input
from reelhouse.sources.snapshot_files import read_bundles
from reelhouse.sources.warehouse import Warehouse


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into staging field by field and return the resulting table with each row's action.

    A null in the feed means "not provided", so fields missing from an extraction keep their stored values.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "staging_videos")
    return loads.load_feed(
        warehouse, read_input(spark, data_dir, "video_snapshots")
    ).rows


def core_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Upsert staging into core and return the resulting table with each row's action.

    Existing videos keep their creation time, so the core table shows when each was first seen.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "core_videos")
    staging = read_input(spark, data_dir, "staging_videos")
    load_result, _ = run_in_parallel(
        spark,
        lambda: loads.load_core(warehouse, standardize(staging), run_time),
        lambda: loads.quarantine_rejected_rows(warehouse, staging, run_time),
    )
    return load_result.rows


def refresh_core_and_history(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Run the daily refresh and return each staging row's outcome and the resulting state of its video.

    Both tables receive the same standardized rows and run time, which keeps them in sync.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir)
    return refresh.refresh_outcomes(
        warehouse.staging.read(), refresh.refresh(warehouse, run_time)
    )


def refresh_retry_after_stop(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = FIRST_REFRESH,
    delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Interrupt a refresh during its history write, retry it and return each video's timestamps in the final tables.

    This recovery drill verifies that a retry rewrites only the unfinished table and creates no duplicate versions.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir)
    run_refresh_recovery_drill(warehouse, run_time, run_time + delay)
    return refresh.summarize_video_timestamps(
        warehouse.core.read(), warehouse.history.read()
    )


def refresh_with_rollback(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Refresh the core table only if the result passes the standard quality rules.

    Return each rule's value for the original, candidate and final table. The rules run on the written candidate
    (write-audit-publish), so readers never see a core table that fails them.
    """
    warehouse = Warehouse.scratch(spark).adopt(
        data_dir, "staging_videos", "core_videos"
    )
    return refresh.guarded_core_refresh(
        warehouse, read_input(spark, data_dir, "quality_rules"), run_time
    )


def gated_core_load(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Run a validated load on all staging rows, rerun it without the invalid rows and return both reports.

    This mirrors the usual response to a failed quality gate: review the report, remove the invalid rows and rerun.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "core_videos")
    staging = read_input(spark, data_dir, "staging_videos")
    initial_report = gated.gated_load(warehouse, run_time, staging, run_id="as stored")
    rerun_report = gated.gated_load(
        warehouse, run_time, gated.filter_loadable_rows(staging), run_id="cleaned"
    )
    return initial_report.selectExpr("1 AS run_no", "*").unionByName(
        rerun_report.selectExpr("2 AS run_no", "*")
    )


def gated_load_by_channel(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Load each channel into core only if all its staging rows pass validation, and return one report per channel.

    With many channels there is always some invalid row, so a table-wide quality gate would block every load.
    """
    warehouse = Warehouse.scratch(spark).adopt(
        data_dir, "staging_videos", "core_videos"
    )
    return gated.gated_load_by_channel(warehouse, run_time)


def backfill_daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day in the feed and return the versions the daily refreshes would have inserted.

    The result matches running every daily refresh, but each table is written only once.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir)
    backfill(warehouse, read_input(spark, data_dir, "video_snapshots"))
    inserted = warehouse.history.read().where("opened_by_load IS NOT NULL")
    return inserted.select("video_id", "valid_from", "valid_to", *TRACKED_FIELDS)


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 4, 17)
) -> DataFrame:
    """Run the file load, refresh and quality checks, and return the check results and run counters.

    This is the full daily pipeline as a scheduler runs it. Failed checks are reported but don't roll back the load.
    """
    files = read_bundles(spark, input_path(data_dir, "snapshot_files"))
    rules = read_input(spark, data_dir, "quality_rules")
    return run_daily_pipeline(
        Warehouse.scratch(spark).adopt(data_dir), files, rules, run_time
    )
