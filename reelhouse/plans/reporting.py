"""Report tables that are updated incrementally from the call log, the scheduler log and the feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import quota, runs, sketches
from reelhouse.operators.keyed import semi_join, upsert_by_key, anti_join
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel
from reelhouse.sources.tables import KeyedTable
from reelhouse.sources.warehouse import Warehouse


def quota_ledger(warehouse: Warehouse) -> KeyedTable:
    """Return the quota ledger table, keyed by account.

    An account's rows are replaced together, since a late-arriving call changes its subsequent running totals.
    """
    return warehouse.keyed("quota_ledger", ["account_id"])


def update_quota_ledger(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Merge a call log batch into the ledger, which retains all days, and return the ledger.

    Processed attempts are stored for deduplication, so batches may overlap, be replayed or arrive late. Only the
    accounts in the batch are written, and only the attempts in its date range are read.
    """
    ledger = quota_ledger(warehouse)
    attempts_table = warehouse.table("quota_attempts")
    incoming = quota.price_attempts(calls)
    attempts = new_attempts = incoming
    if attempts_table.parts:
        first_day, last_day = incoming.agg(F.min("day"), F.max("day")).first()
        existing = attempts_table.read().where(
            F.col("day").between(first_day, last_day)
        )
        new_attempts = anti_join(incoming, existing, ["call_id", "attempt"])
        attempts = semi_join(
            existing, incoming.select(*quota.BUDGET_KEY).distinct(), quota.BUDGET_KEY
        ).unionByName(new_attempts)
    usage = quota.aggregate_daily_usage(attempts)
    if ledger.parts:
        usage = upsert_by_key(
            ledger.read_keys_of(usage).select(*usage.columns), usage, quota.BUDGET_KEY
        )
    run_in_parallel(
        warehouse.spark,
        lambda: ledger.patch(quota.build_ledger(usage)),
        lambda: attempts_table.append(new_attempts),
    )
    return ledger.read()


def update_run_reports(warehouse: Warehouse, task_runs: DataFrame) -> DataFrame:
    """Upsert a report for each logged run into `run_reports`, and return that table."""
    table = warehouse.keyed("run_reports", runs.RUN_KEY)
    table.patch(runs.run_reports(task_runs))
    return table.read()


def raise_task_alerts(warehouse: Warehouse, task_runs: DataFrame) -> DataFrame:
    """Append an alert to `task_alerts` for each failed task that has none yet, and return that table."""
    table = warehouse.table("task_alerts")
    table.append_new(runs.failure_alerts(task_runs), runs.TASK_KEY)
    return table.read()


def _sketch_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("coverage_sketches", ["day"])


def update_coverage_sketches(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge a feed batch into the daily coverage sketches, and return all sketches.

    A day's rows are added only if they differ from those of every earlier batch, so replaying a batch is idempotent.
    Batches that partially overlap within a day inflate its row count, but not its distinct video or channel counts.
    """
    table = _sketch_table(warehouse)
    daily_sketches = sketches.build_daily_sketches(feed)
    if table.parts:
        daily_sketches = materialize(daily_sketches)
        daily_sketches = sketches.merge_sketches(
            table.read_keys_of(daily_sketches), daily_sketches
        )
    table.patch(daily_sketches)
    return table.read()


def estimate_coverage_between(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of rows, distinct videos and distinct channels in a date range from stored sketches alone."""
    return sketches.estimate_coverage(
        _sketch_table(warehouse).read().where(F.col("day").between(first_day, last_day))
    )
