"""Backfill missed daily loads."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import utc_day
from reelhouse.operators import backfill as daily_states
from reelhouse.operators.history import apply_observations
from reelhouse.operators.upsert import upsert_core
from reelhouse.plans.loads import publish_upsert, publish_versions
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel, scan_settings, temporary_settings
from reelhouse.sources.tables import Table
from reelhouse.sources.warehouse import HistoryTable, VideoTable, Warehouse

log = logging.getLogger(__name__)

_WATERMARK_PROPERTY = "backfilled_through"

# Each task writes one file for open versions and one for closed ones. Spark falls back to sorting at this limit.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_last_backfilled_day(table: Table) -> date:
    """Return the table's backfill watermark (the last day applied), or `date.min` if it was never backfilled."""
    return date.fromisoformat(
        table.notes.get(_WATERMARK_PROPERTY, date.min.isoformat())
    )


def backfill(
    warehouse: Warehouse,
    feed_df: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> list[date]:
    """Backfill the tables as if one load and one refresh had run for each day on which records landed.

    Each table is written once, regardless of the number of days, and stores its own watermark. Staging, from which
    core and history are derived, is published last, so a restart never applies a day twice. Returns the days applied.
    """
    spark = warehouse.spark
    staging = warehouse.staging
    date_filter = f"date(landed_at) BETWEEN DATE'{first_day}' AND DATE'{last_day}'"
    pending_df = feed_df.where(
        f"{date_filter} AND date(landed_at) > DATE'{get_last_backfilled_day(staging)}'"
    )
    counts_by_day = dict(pending_df.groupBy(utc_day("landed_at")).count().collect())
    days = sorted(counts_by_day)
    if not days:
        return []
    with temporary_settings(
        spark,
        scan_settings(spark, sum(counts_by_day.values())) | _UNSORTED_WRITE_SETTINGS,
    ):
        states_df, metrics = (
            daily_states.build_staging_states(staging.read(), pending_df, days[0]),
            Observation(),
        )
        states_df = materialize(
            states_df.observe(metrics, F.expr("count(*) AS states"))
        )
        staged_write, *_ = run_in_parallel(
            spark,
            partial(staging.draft, daily_states.get_final_staging(states_df)),
            partial(_backfill_core, warehouse.core, states_df, days),
            partial(
                _backfill_history,
                warehouse.history,
                states_df,
                metrics.get["states"],
                days[-1],
            ),
        )
    staging.publish(
        staged_write,
        drop=staging.parts,
        notes={_WATERMARK_PROPERTY: days[-1].isoformat()},
    )
    log.info("backfilled %d days, from %s through %s", len(days), days[0], days[-1])
    return days


def _backfill_core(core: VideoTable, states: DataFrame, days: list[date]) -> None:
    if get_last_backfilled_day(core) < days[-1]:
        merged_df = upsert_core(
            core.read_for_upsert(), daily_states.build_final_core_rows(states, days)
        )
        publish_upsert(core, merged_df, {_WATERMARK_PROPERTY: days[-1].isoformat()})


def _backfill_history(
    history: HistoryTable, states: DataFrame, state_count: int, through: date
) -> None:
    watermark = get_last_backfilled_day(history)
    if watermark < through:
        observations_df = daily_states.build_observations(
            states.where(F.expr(f"day > DATE'{watermark}'"))
        )
        apply_fn = partial(apply_observations, observed_rows=state_count)
        publish_versions(
            history,
            apply_fn,
            observations_df,
            {_WATERMARK_PROPERTY: through.isoformat()},
        )
