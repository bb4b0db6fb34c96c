"""The daily refresh job: standardize all staging rows and load them into core and history."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import EmptyInputError
from reelhouse.functions.counts import are_counts_parseable
from reelhouse.operators import rules, upsert
from reelhouse.operators.keyed import null_safe_join
from reelhouse.operators.standardize import standardize
from reelhouse.plans.loads import (
    LoadResult,
    JobRun,
    draft_upsert,
    load_core,
    load_history,
    quarantine_rejected_rows,
)
from reelhouse.schemas import CORE_COLUMNS
from reelhouse.session import run_in_parallel
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The core and history load results of a refresh, and the staging rows it rejected."""

    core: LoadResult
    history: LoadResult
    rejected: DataFrame


def refresh(
    warehouse: Warehouse, run_time: datetime, run_id: str | None = None
) -> RefreshResult:
    """Upsert staging into core and merge it into the SCD Type 2 history table.

    The two tables are independent and are written in parallel. A retry with the same `run_id` (by default the run
    time) skips any table that was already committed. Before writing anything, raises `EmptyInputError` if staging
    is empty, or `StaleRunError` if a later run has published to either table.
    """
    staging = warehouse.staging.read_for_upsert()
    if staging.isEmpty():
        raise EmptyInputError("staging is empty")
    run = JobRun("refresh", run_time, run_id or run_time.isoformat())
    run.require_latest(warehouse.core, warehouse.history)
    videos = standardize(staging)
    return RefreshResult(
        *run_in_parallel(
            warehouse.spark,
            lambda: load_core(warehouse, videos, run_time, run),
            lambda: load_history(warehouse, videos, run_time, run),
            lambda: quarantine_rejected_rows(warehouse, staging, run_time, run),
        )
    )


def refresh_outcomes(staging: DataFrame, result: RefreshResult) -> DataFrame:
    """Return each staging row's core and history actions, and its video's resulting state in both tables.

    `result` must come from an uninterrupted refresh.
    """
    core = result.core.rows.select(
        "video_id",
        "action",
        "title",
        "content_type",
        "view_count",
        "created_at",
        "updated_at",
    )
    version_stats = result.history.rows.groupBy("video_id").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(valid_to IS NULL) AS open_versions"),
        F.expr("bool_or(action = 'inserted') AS opened"),
        F.expr("bool_or(action = 'closed') AS closed"),
    )
    staging_rows = staging.select("video_id", are_counts_parseable().alias("accepted"))
    return null_safe_join(
        null_safe_join(staging_rows, core, ["video_id"], "left"),
        version_stats,
        ["video_id"],
        "left",
    ).selectExpr(
        "video_id",
        "if(accepted, action, 'rejected') AS core_action",
        """CASE WHEN NOT accepted THEN 'rejected' WHEN closed THEN 'changed' WHEN opened THEN 'opened'
                ELSE 'unchanged' END AS history_action""",
        "title",
        "content_type",
        "view_count",
        "created_at",
        "updated_at",
        "zeroifnull(versions) AS versions",
        "zeroifnull(open_versions) AS open_versions",
    )


def summarize_video_timestamps(core: DataFrame, history: DataFrame) -> DataFrame:
    """Return audit timestamps, version counts and latest `valid_from` and `valid_to` per video in core or history."""
    version_stats = history.groupBy("video_id").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(valid_to IS NULL) AS open_versions"),
        F.expr("max(valid_from) AS last_valid_from"),
        F.expr("max(valid_to) AS last_valid_to"),
    )
    audit_timestamps = core.select("video_id", "created_at", "updated_at")
    return null_safe_join(audit_timestamps, version_stats, ["video_id"], "full").fillna(
        0, ["versions", "open_versions"]
    )


def guarded_core_refresh(
    warehouse: Warehouse, rule_table: DataFrame, run_time: datetime
) -> DataFrame:
    """Stage the refreshed core table, and publish it only if none of the standard core rules fails.

    Returns each rule's observed value before the refresh, on the candidate and after the refresh. A rollback simply
    leaves the staged write unpublished.
    """
    core_rules = rule_table.where("suite = 'standard' AND table_name = 'core_videos'")
    core = warehouse.core
    staging = warehouse.staging.read_for_upsert()
    videos = upsert.with_audit_timestamps(standardize(staging), run_time)
    (staged_write, candidate), baseline_results, _ = run_in_parallel(
        warehouse.spark,
        lambda: draft_upsert(core, upsert.upsert_core(core.read_for_upsert(), videos)),
        lambda: rules.evaluate_rules(core_rules, {"core_videos": core.read()}),
        lambda: quarantine_rejected_rows(warehouse, staging, run_time),
    )
    candidate_results = rules.evaluate_rules(
        core_rules,
        {"core_videos": candidate.rows.select(*CORE_COLUMNS)},
        ["core_videos"],
    )
    if failures := format_rule_failures(candidate_results):
        log.warning("core refresh rolled back: %s", failures)
        warehouse.raise_alert(
            "guarded_refresh", run_time, "check_candidate", "core_videos", failures
        )
    else:
        core.publish_verified(staged_write)
    return (
        baseline_results.selectExpr("rule_id", "observed AS observed_before")
        .join(candidate_results, "rule_id")
        .selectExpr(
            "rule_id",
            "observed_before",
            "observed AS observed_candidate",
            "status",
            f"'{'ROLLED_BACK' if failures else 'PUBLISHED'}' AS outcome",
            f"{'observed_before' if failures else 'observed'} AS observed_after",
        )
    )


def format_rule_failures(rule_results: DataFrame) -> str | None:
    """Return a one-line summary of the failed rules, or None if none failed."""
    failed_count, first_rule_id = (
        rule_results.where("status = 'FAILED'")
        .agg(F.count("*"), F.min("rule_id"))
        .first()
    )
    return (
        f"{failed_count} of the rules failed, first rule {first_rule_id}"
        if failed_count
        else None
    )
