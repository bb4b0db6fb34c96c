"""Operational queries for API quota, retries and scheduler runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import quota, runs
from reelhouse.plans import reporting
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse


def _read_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_calls")


def api_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize final API call outcomes after retries, by day and endpoint.

    Distinguishes quota exhaustion from transient API errors, which need different fixes.
    """
    return quota.summarize_retry_outcomes(_read_api_calls(spark, data_dir))


def quota_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quota ledger: units used, units remaining and maximum fetchable videos per account and day."""
    return reporting.update_quota_ledger(
        Warehouse.scratch(spark), _read_api_calls(spark, data_dir)
    )


def quota_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which calls pass the quota check, processing them in order per account and day.

    A rejected call consumes no quota, so a later, cheaper call may still be admitted that day.
    """
    return quota.admit_calls(_read_api_calls(spark, data_dir))


def fetch_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's cost and check whether its account had enough quota at request time.

    Lets callers reduce the request size before consuming any quota.
    """
    return quota.estimate_fetches(
        read_input(spark, data_dir, "fetch_requests"), _read_api_calls(spark, data_dir)
    )


def planned_fetch_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 11, 18)
) -> DataFrame:
    """Estimate each channel's full-catalogue fetch cost and compare it with the account's remaining quota at `as_of`.

    This is a dry run: it makes no requests and consumes no quota.
    """
    core, requests = (
        read_input(spark, data_dir, name) for name in ("core_videos", "fetch_requests")
    )
    return quota.estimate_plan_costs(
        quota.build_catalogue_plans(core, requests, as_of),
        _read_api_calls(spark, data_dir),
        as_of,
    )


def quota_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quota usage by channel and endpoint.

    Helps identify channels to fetch less often when quota is low.
    """
    return quota.spend_by_channel(
        _read_api_calls(spark, data_dir), read_input(spark, data_dir, "fetch_requests")
    )


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per scheduled run: status, failed tasks, retries, row counts and duration."""
    return reporting.update_run_reports(
        Warehouse.scratch(spark), read_input(spark, data_dir, "task_runs")
    )


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each task that failed on its final attempt.

    Tasks that succeeded on retry or were blocked by an upstream failure do not trigger alerts.
    """
    return reporting.raise_task_alerts(
        Warehouse.scratch(spark), read_input(spark, data_dir, "task_runs")
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts, success rate, retries, rows saved and durations per job and day."""
    return runs.run_metrics(read_input(spark, data_dir, "task_runs"))
