"""Data quality metrics for the scheduled feed, per channel and per day."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing
from reelhouse.functions.timestamps import (
    hours_between,
    instant,
    seconds_between,
    utc_day,
)
from reelhouse.operators.checks import quarantine_conditions, check_status_sql
from reelhouse.schemas import RECORD_KEY, REQUIRED_FIELDS


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that trigger an alert when a channel's feed breaches them."""

    min_records: float = 1
    max_null_percentage: float = 5
    max_duplicate_percentage: float = 0
    freshness_hours: float = 24


def threshold_profile(
    feed: DataFrame, now: datetime, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Check each channel's volume, highest null rate among required fields, duplicate rate and freshness."""
    key_stats = feed.groupBy("channel_handle", "extraction_id", "video_id").agg(
        F.count("*").alias("n_rows"),
        F.max("extracted_at").alias("extracted_at"),
        *[F.count_if(F.isnull(name)).alias(f"null_{name}") for name in REQUIRED_FIELDS],
    )
    n_rows = F.sum("n_rows")
    max_null_count = F.greatest(*[F.sum(f"null_{name}") for name in REQUIRED_FIELDS])
    metrics = key_stats.groupBy("channel_handle").agg(
        n_rows.cast("double").alias("min_records"),
        (max_null_count * 100 / n_rows).alias("max_null_percentage"),
        ((n_rows - F.count("*")) * 100 / n_rows).alias("max_duplicate_percentage"),
        hours_between(F.max("extracted_at"), instant(now)).alias("freshness_hours"),
    )
    thresholds = {name: float(limit) for name, limit in asdict(limits).items()}
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    breach_condition = (
        "if(check_name = 'min_records', observed < threshold, observed > threshold)"
    )
    return (
        metrics.unpivot("channel_handle", list(thresholds), "check_name", "observed")
        .withColumn("threshold", threshold_map[F.col("check_name")])
        .withColumn("status", F.expr(check_status_sql(breach_condition)))
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """Compute the valid record share, check failures, field fill rates and maximum landing delay per extraction day."""
    populated_flags = {
        **{
            f"{name}_share": ~is_missing(name)
            for name in ("title", "description", "published_at", "duration")
        },
        "category_share": ~is_missing("category_id"),
        "tags_share": F.zeroifnull(F.array_size("tags")) > 0,
    }
    failure_count = sum(
        condition.cast("int") for condition in quarantine_conditions().values()
    )
    # Project records down to a few flags before deduplicating.
    flagged = feed.withColumns({**populated_flags, "faults": failure_count})
    records = flagged.select(
        *RECORD_KEY, "extracted_at", "landed_at", "faults", *populated_flags
    ).distinct()
    return records.groupBy(utc_day("extracted_at").alias("day")).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(faults = 0) / count(*) AS valid_share"),
        F.expr("sum(faults) AS faults"),
        *[F.expr(f"count_if({name}) / count(*) AS {name}") for name in populated_flags],
        F.max(seconds_between("extracted_at", "landed_at")).alias("max_delay_seconds"),
    )
