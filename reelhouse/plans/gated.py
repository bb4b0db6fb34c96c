"""Validated loads: rows must pass data quality checks to reach core or leave quarantine."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import JOB_ERRORS, IntegrityError
from reelhouse.functions.counts import are_counts_parseable
from reelhouse.operators import checks
from reelhouse.operators.copies import drop_sparse_duplicates
from reelhouse.operators.keyed import null_safe_join, anti_join
from reelhouse.operators.standardize import standardize
from reelhouse.plans.loads import load_core
from reelhouse.schemas import RECORD_KEY
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel, create_local_df, temporary_settings
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Each task keeps a file open for each of the two partitions. Spark falls back to sorting at this limit.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_REPORT_SCHEMA = """
    status string, total_records bigint, failed_checks array<string>, records_validated bigint,
    records_saved bigint, total_core_records bigint, alert boolean"""


def filter_loadable_rows(staging_df: DataFrame) -> DataFrame:
    """Filter out the staging rows that would fail a gated load."""
    return staging_df.where(~checks.fails_validation() & are_counts_parseable())


def gated_load(
    warehouse: Warehouse,
    run_time: datetime,
    staging_df: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert staging, or the given rows, into core only if every check passes and every count is parseable.

    The run is recorded in `gated_load_reports` regardless of outcome, and a failure raises an alert that names the
    failed stage. Returns the one-row report. History is not modified.
    """
    source_df = (
        warehouse.staging.read_for_upsert() if staging_df is None else staging_df
    )
    counts = checks.validation_counts(source_df).first()
    failed_checks = sorted(
        name for name in checks.validation_check_names() if counts[name]
    )
    load_result = None
    if failed_checks:
        status = "VALIDATION_FAILED"
        stage = "validate"
        detail = ", ".join(failed_checks)
    elif counts.unreadable_count:
        status = "SAVE_FAILED"
        stage = "save_core"
        detail = f"{counts.unreadable_count} rows have an unreadable count"
    else:
        try:
            status, load_result = "SUCCESS", load_core(
                warehouse, standardize(source_df), run_time
            )
        except JOB_ERRORS as error:
            log.exception("the core write failed")
            status, stage, detail = "SAVE_FAILED", "save_core", str(error)
    if load_result is None:
        warehouse.raise_alert(
            "gated_load", run_time, stage, "staging_videos", detail, run_id
        )
    report = {
        "status": status,
        "total_records": counts.total_records,
        "failed_checks": failed_checks,
        "records_validated": 0 if failed_checks else counts.total_records,
        "records_saved": load_result.upserted if load_result else 0,
        "total_core_records": (
            load_result.counts["total"]
            if load_result
            else warehouse.core.read().count()
        ),
        "alert": load_result is None,
    }
    report_df = create_local_df(warehouse.spark, [report], _REPORT_SCHEMA)
    return warehouse.record("gated_load_reports", run_time, report_df, run_id)


def gated_load_by_channel(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run a gated load with per-channel validation, so that invalid rows block only their own channel.

    Returns one report per channel, as added to `channel_load_reports`; each failed channel raises an alert.
    """
    channel_key = ["channel_handle"]
    staging_df = warehouse.staging.read()
    validation_df = materialize(checks.validate_by_channel(staging_df))
    failed_df = validation_df.where("status <> 'SUCCESS'")
    alerts_df = failed_df.selectExpr(
        "if(bad_rows > 0, 'validate', 'save_core') AS stage",
        "channel_handle AS subject",
        "status AS detail",
    )
    load_result, _ = run_in_parallel(
        warehouse.spark,
        lambda: load_core(
            warehouse,
            standardize(anti_join(staging_df, failed_df, channel_key)),
            run_time,
        ),
        lambda: warehouse.raise_alerts("gated_load_by_channel", run_time, alerts_df),
    )
    upsert_counts_df = load_result.rows.groupBy(channel_key).agg(
        F.expr("count_if(action = 'inserted') AS inserted"),
        F.expr("count_if(action = 'updated') AS updated"),
    )
    reports_df = null_safe_join(
        validation_df, upsert_counts_df, channel_key, "left"
    ).fillna(0, ["inserted", "updated"])
    return warehouse.record("channel_load_reports", run_time, reports_df)


def screen_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed and split it into the `accepted` and `quarantined` partitions of `screened_records`.

    Both are written in a single pass. Returns the quarantined records, with their raw values and `reasons`.
    """
    table = warehouse.table("screened_records")
    partition = F.when(F.array_size("reasons") == 0, ACCEPTED).otherwise(QUARANTINED)
    with temporary_settings(feed_df.sparkSession, _UNSORTED_WRITE_SETTINGS):
        staged_write, expected_count = run_in_parallel(
            warehouse.spark,
            lambda: table.draft(
                checks.with_quarantine_reasons(
                    drop_sparse_duplicates(feed_df, RECORD_KEY)
                ),
                partition,
            ),
            feed_df.select(*RECORD_KEY).distinct().count,
        )
    written_count = table.read_draft(staged_write).count()
    if written_count != expected_count:
        raise IntegrityError(
            f"{written_count} records were accepted or quarantined, but {expected_count} came in"
        )
    table.publish(staged_write, drop=table.parts)
    return table.read_parts([QUARANTINED])
