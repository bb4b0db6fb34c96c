"""Monitoring and health reports built from the API call log, the scheduler log and the feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import monitoring, paging, quota, runs
from reelhouse.queries import PERIOD_END
from reelhouse.sources.inputs import read_input

LAST_NOON = PERIOD_END - timedelta(hours=12)


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which an endpoint frequently returned server errors or no response.

    Runs that failed during these periods need a retry rather than a fix.
    """
    return monitoring.api_outages(read_input(spark, data_dir, "api_calls"))


def quota_status(
    spark: SparkSession, data_dir: str, now: datetime = LAST_NOON
) -> DataFrame:
    """Return each account's used and remaining quota as of `now`."""
    return monitoring.quota_status(read_input(spark, data_dir, "api_calls"), now)


def quota_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per account and day whether morning usage predicted quota exhaustion, and whether the limit was reached.

    An at-risk account can be throttled before its calls are rejected.
    """
    return monitoring.quota_outlook(read_input(spark, data_dir, "api_calls"))


def fetch_cost_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated request costs with the quota units actually billed.

    Quota is reserved based on the estimate, so its accuracy matters.
    """
    requests = read_input(spark, data_dir, "fetch_requests")
    return quota.summarize_estimate_accuracy(
        requests, read_input(spark, data_dir, "api_calls")
    )


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's used, refetched and unreachable playlist pages, and flag broken page token chains.

    Every fetch costs quota, whether or not its page is used.
    """
    return paging.audit_fetches(read_input(spark, data_dir, "playlist_pages"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failed runs per job and channel, with their recovery time and escalation flag.

    The input log covers channels where every job runs daily, so a streak's length equals the outage duration in days.
    """
    return runs.failure_streaks(read_input(spark, data_dir, "daily_task_runs"))


def channel_health(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Return one row per channel with its data freshness, valid record ratio, run success rate and quota usage."""
    tables = ("video_snapshots", "task_runs", "fetch_requests", "api_calls")
    return monitoring.channel_health(
        *[read_input(spark, data_dir, table) for table in tables], now
    )
