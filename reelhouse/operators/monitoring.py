"""Operational monitoring reports: API outages, quota exhaustion risk and channel health."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import are_counts_parseable
from reelhouse.functions.timestamps import hour_start, hours_between, instant, utc_day
from reelhouse.operators import quota
from reelhouse.operators.checks import fails_validation
from reelhouse.operators.feed_quality import AlertThresholds
from reelhouse.operators.runs import finished_runs
from reelhouse.schemas import RECORD_KEY

# User-supplied handles may have mixed case, a leading `@` or surrounding spaces.
_NORMALIZED_CHANNEL_EXPR = (
    "lower(trim(LEADING '@' FROM trim(channel_handle))) AS channel"
)


def api_outages(
    calls: DataFrame, min_failures: int = 3, min_percent: int = 25
) -> DataFrame:
    """Detect API outages per endpoint by merging consecutive unhealthy hours.

    Only missing responses and server errors count as failures; rejections and rate limits are client errors.
    An hour is unhealthy if it has at least `min_failures` failures and a failure rate of at least `min_percent`.
    """
    attempts = calls.select(
        "call_id",
        "attempt",
        "endpoint",
        hour_start("called_at").alias("hour"),
        F.expr("http_status IS NULL OR http_status >= 500").alias("failed"),
    )
    hourly_counts = (
        attempts.distinct()
        .groupBy("endpoint", "hour")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
    )
    unhealthy_hours = hourly_counts.where(
        f"failures >= {min_failures} AND failures * 100 >= attempts * {min_percent}"
    )
    outages = unhealthy_hours.groupBy(
        "endpoint", F.session_window("hour", "1 hour").alias("outage")
    ).agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    return outages.selectExpr(
        "endpoint",
        "outage.start AS started_at",
        "outage.end AS ended_at",
        "attempts",
        "failures",
    )


def quota_outlook(
    calls: DataFrame, at_hour: int = 12, limit: int = quota.DAILY_LIMIT
) -> DataFrame:
    """Forecast quota exhaustion per account and day from usage before `at_hour`, alongside actual usage.

    For the current day, `at_risk` is an early warning. For past days, `limit_reached` shows how reliable it was.
    """
    billed = quota.billed_attempts(
        calls.withColumn("early", F.hour("called_at") < at_hour), "early"
    )
    daily_usage = billed.groupBy(*quota.BUDGET_KEY).agg(
        F.expr("sum(if(early, units, 0)) AS used_early"),
        F.expr("sum(units) AS daily_usage"),
    )
    return daily_usage.selectExpr(
        *quota.BUDGET_KEY,
        "used_early",
        f"used_early * 24 div {at_hour} AS projected_usage",
        f"used_early * 24 >= {limit * at_hour} AS at_risk",
        "daily_usage",
        f"daily_usage >= {limit} AS limit_reached",
    )


def quota_status(
    calls: DataFrame, now: datetime, limit: int = quota.DAILY_LIMIT
) -> DataFrame:
    """Return each account's quota ledger row as of `now`. An account with no calls that day has its full quota."""
    today = utc_day(instant(now))
    daily_usage = quota.daily_usage(calls.where(F.col("called_at") < instant(now)))
    account_usage = daily_usage.groupBy("account_id").agg(
        F.sum(F.when(F.col("day") == today, F.col("daily_usage")).otherwise(0)).alias(
            "daily_usage"
        ),
        F.sum("daily_usage").alias("total_usage"),
    )
    return quota.with_remaining_quota(account_usage.withColumn("day", today), limit)


def channel_health(
    feed: DataFrame,
    task_runs: DataFrame,
    requests: DataFrame,
    calls: DataFrame,
    now: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Report feed freshness and validity, run success rate and quota usage per normalized channel handle.

    Each source is aggregated by channel first, so the joins are one-to-one regardless of channel volume.
    """
    is_valid = (~fails_validation() & are_counts_parseable()).alias("valid")
    records = feed.select(
        *RECORD_KEY, F.expr(_NORMALIZED_CHANNEL_EXPR), "extracted_at", is_valid
    ).distinct()
    feed_stats = records.groupBy("channel").agg(
        F.count("*").alias("records"),
        F.expr("count_if(valid) / count(*) AS valid_share"),
        hours_between(F.max("extracted_at"), instant(now)).alias("silent_hours"),
    )
    run_stats = (
        finished_runs(task_runs)
        .groupBy(F.expr(_NORMALIZED_CHANNEL_EXPR))
        .agg(
            F.count("*").alias("finished_runs"),
            F.expr("count_if(status = 'SUCCESS') / count(*) AS success_rate"),
        )
    )
    quota_usage = (
        quota.with_billed_units(requests, calls)
        .groupBy(F.expr(_NORMALIZED_CHANNEL_EXPR))
        .agg(F.sum("billed_units").alias("quota_units"))
    )
    channels = feed_stats.join(run_stats, "channel", "full").join(
        quota_usage, "channel", "full"
    )
    is_fresh = F.coalesce(
        F.col("silent_hours") <= thresholds.freshness_hours, F.lit(False)
    )
    return channels.fillna(0, ["records", "finished_runs", "quota_units"]).withColumn(
        "fresh", is_fresh
    )
