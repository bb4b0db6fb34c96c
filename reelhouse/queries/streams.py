"""Streaming queries. Each replays its full input table in arrival order, with one restart partway through."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.queries import PERIOD_END
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.loads import CoreStream, HistoryStream, StagingStream
from reelhouse.streaming.monitors import FreshnessGaps, QualityWindows, QuotaAlerts
from reelhouse.streaming.runner import StreamJob, replay


def _replay_input(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_input(job.spark, data_dir, job.source))


def stream_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot files into staging and return it with the number of records merged into each row.

    Keeps staging in sync with the landing directory without waiting for the daily load.
    """
    return _replay_input(
        StagingStream(Warehouse.scratch(spark).adopt(data_dir, "staging_videos")),
        data_dir,
    )


def stream_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a core table. Late-arriving extractions never overwrite newer values."""
    return _replay_input(CoreStream(Warehouse.scratch(spark)), data_dir)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history from the incoming feed, skipping stale records.

    Closed versions are immutable, so downstream consumers can rely on them.
    """
    return _replay_input(HistoryStream(Warehouse.scratch(spark)), data_dir)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete and late records per extraction hour, with an alert flag.

    Detects a faulty extractor within the hour instead of in the next daily report.
    """
    return _replay_input(QualityWindows(Warehouse.scratch(spark)), data_dir)


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls at which accounts reached their quota warning threshold or daily limit.

    Each alert is emitted once per account and day, even across restarts.
    """
    return _replay_input(QuotaAlerts(Warehouse.scratch(spark)), data_dir)


def stream_freshness_gaps(
    spark: SparkSession, data_dir: str, horizon: datetime = PERIOD_END
) -> DataFrame:
    """Find gaps before `horizon` in which a channel produced no data for more than 24 hours.

    Record-level checks cannot detect a channel that sends no data, so freshness is monitored separately.
    """
    return _replay_input(FreshnessGaps(Warehouse.scratch(spark), horizon), data_dir)
