"""Data quality checks on the feed and the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import checks, feed_quality
from reelhouse.plans import gated, quality
from reelhouse.queries import FIRST_REFRESH, PERIOD_END
from reelhouse.schemas import RECORD_KEY
from reelhouse.sources.inputs import read_input, read_stored
from reelhouse.sources.warehouse import Warehouse


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "video_snapshots")


def core_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the core table for missing required values and duplicate IDs."""
    return checks.completeness(read_input(spark, data_dir, "core_videos"))


def core_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the core table for negative view counts, malformed publication timestamps and negative durations."""
    return checks.consistency(read_input(spark, data_dir, "core_videos"))


def staging_validation(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Run the pre-load checks on staging. If `gate` is set, raise an error when any check fails."""
    results = checks.validate_staging(read_input(spark, data_dir, "staging_videos"))
    if gate:
        checks.require_passed(results)
    return results


def rule_scan(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Evaluate each configured rule and return its observed value and status.

    Rules are stored in a table so that teams can add checks without changing code.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir)
    _, results = quality.rule_scan(
        warehouse, read_input(spark, data_dir, "quality_rules"), run_time
    )
    return results


def quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Combine the completeness, consistency and standard-rule suites into one report.

    This is the daily quality job. It alerts on failure but never blocks or modifies a load.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir)
    return quality.quality_report(
        warehouse, read_input(spark, data_dir, "quality_rules"), run_time
    )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed records and return them with all their rejection reasons.

    Valid records can continue downstream, while invalid ones are kept unchanged for review.
    """
    quarantined = gated.screen_feed(
        Warehouse.scratch(spark), _read_feed(spark, data_dir)
    )
    return quarantined.select(*RECORD_KEY, "channel_handle", "video_id", "reasons")


def format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ID length and strict UTC timestamp format in the feed and each stored table."""
    return checks.format_checks(
        _read_feed(spark, data_dir), read_stored(spark, data_dir)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each stored table and within each extraction.

    This check is needed because file storage does not enforce unique constraints.
    """
    return checks.duplicate_keys(
        _read_feed(spark, data_dir), read_stored(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that are inconsistent across staging, core and history, with the type of mismatch.

    The three tables are written separately, so a missing or partial load shows up as a mismatch.
    """
    return checks.reconcile_layers(*read_stored(spark, data_dir).values())


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and last write times for the three stored tables."""
    return checks.table_sizes(read_stored(spark, data_dir))


def threshold_profile(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Check each channel's feed against the alert thresholds for volume, nulls, duplicates and freshness."""
    return feed_quality.threshold_profile(_read_feed(spark, data_dir), now)


def daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's valid record ratio, violation count, field completeness and arrival delay by day.

    These metrics reveal gradual degradation well before an alert threshold is crossed.
    """
    return feed_quality.daily_quality(_read_feed(spark, data_dir))
