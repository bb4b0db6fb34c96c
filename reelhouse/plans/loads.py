"""Shared load steps for the staging, core and history tables.

Each load follows the write-audit-publish pattern: stage the data, validate and count it, then commit. A load that is
given a `JobRun` records the run and its counts in the same commit, and is skipped if the table has already recorded
that run. This makes loads idempotent, so a job can be restarted at any point.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import IntegrityError, StaleRunError
from reelhouse.functions.timestamps import instant
from reelhouse.operators import history, upsert
from reelhouse.operators.standardize import rejected
from reelhouse.session import cached, run_in_parallel
from reelhouse.sources import snapshot_files
from reelhouse.sources.tables import (
    MAIN_PART,
    PATCHES_PART,
    StagedWrite,
    CommitMetadata,
    Table,
)
from reelhouse.sources.warehouse import HistoryTable, VideoTable, Warehouse

log = logging.getLogger(__name__)

_LAST_VERSION_ID_PROPERTY = "last_version_id"


@dataclass(frozen=True)
class JobRun:
    """One run of a job. Retries of a run share its `run_id`."""

    job: str
    time: datetime
    run_id: str

    def require_latest(self, *tables: Table) -> None:
        """Raise `StaleRunError` if a later run of the job has published to any of the tables."""
        for table in tables:
            last_run_time = table.notes.get(self.job, {}).get("time")
            if last_run_time and datetime.fromisoformat(last_run_time) > self.time:
                raise StaleRunError(
                    f"{table.path} has the {self.job} of {last_run_time}, which is later than {self.time}"
                )

    def counts_in(self, table: Table) -> dict[str, int] | None:
        """Return the counts this run committed to the table, or None if it hasn't published there."""
        self.require_latest(table)
        last_run = table.notes.get(self.job)
        return (
            last_run["counts"]
            if last_run and last_run["run_id"] == self.run_id
            else None
        )

    def note(self, counts: dict[str, int]) -> CommitMetadata:
        """Build the commit metadata that marks this run as complete."""
        return {
            self.job: {
                "run_id": self.run_id,
                "time": self.time.isoformat(),
                "counts": counts,
            }
        }


@dataclass(frozen=True)
class LoadResult:
    """A load's counts and resulting table rows, each with an `action`. `rows` is None if the load was skipped."""

    counts: dict[str, int]
    rows: DataFrame | None = None

    @property
    def upserted(self) -> int:
        """The number of rows inserted or updated."""
        return self.counts["inserted"] + self.counts.get("updated", 0)


def draft_upsert(
    table: VideoTable, merged: DataFrame
) -> tuple[StagedWrite, LoadResult]:
    """Stage and validate an upsert without publishing it."""
    staged_write = table.draft_upserted(merged)
    return staged_write, verify_upsert(table, staged_write)


def verify_upsert(table: Table, staged_write: StagedWrite) -> LoadResult:
    """Count the staged rows by action, raising `IntegrityError` if `video_id` is not unique."""
    staged_df = table.read_draft(staged_write)
    counts_by_video = staged_df.groupBy("video_id").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(action = 'inserted') AS inserted"),
        F.expr("count_if(action IN ('updated', 'replaced')) AS updated"),
    )
    total, inserted, updated, duplicate_id_count = counts_by_video.selectExpr(
        "count(*)",
        "zeroifnull(sum(inserted))",
        "zeroifnull(sum(updated))",
        "count_if(n > 1)",
    ).first()
    if duplicate_id_count:
        raise IntegrityError(
            f"{duplicate_id_count} video ids would have more than one row in {table.path}"
        )
    return LoadResult(
        {"total": total, "inserted": inserted, "updated": updated}, staged_df
    )


def publish_upsert(
    table: VideoTable,
    merged: DataFrame,
    metadata: CommitMetadata | None = None,
    run: JobRun | None = None,
) -> LoadResult:
    """Stage, validate and publish the merged rows as the table's new contents."""
    staged_write, result = draft_upsert(table, merged)
    return _publish(
        table, staged_write, result, run.note(result.counts) if run else metadata
    )


def _publish(
    table: VideoTable,
    staged_write: StagedWrite,
    result: LoadResult,
    metadata: CommitMetadata | None,
) -> LoadResult:
    table.publish_verified(staged_write, metadata)
    log.info(
        "%s: %d rows inserted or updated %s", table.path, result.upserted, result.counts
    )
    return result


def load_feed(warehouse: Warehouse, feed: DataFrame) -> LoadResult:
    """Merge feed records into staging."""
    staging = warehouse.staging
    return publish_upsert(staging, upsert.merge_feed(staging.read_for_upsert(), feed))


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    run: JobRun | None = None,
    strict: bool = False,
) -> LoadResult:
    """Merge snapshot files into staging.

    Malformed files are recorded in `malformed_files` or, if `strict`, fail the load.
    """
    staging = warehouse.staging
    if run and (counts := run.counts_in(staging)):
        return LoadResult(counts)
    with cached(snapshot_files.parse_documents(files)) as documents:
        if strict:
            snapshot_files.require_well_formed(documents)
        merged = upsert.merge_file_records(
            staging.read_for_upsert(), snapshot_files.explode_records(documents)
        )
        (staged_write, result), input_counts, _ = run_in_parallel(
            warehouse.spark,
            lambda: draft_upsert(staging, merged.drop("records_applied")),
            documents.selectExpr(
                "count_if(NOT well_formed) AS files_rejected",
                "zeroifnull(sum(array_size(videos))) AS records_loaded",
            ).first,
            lambda: quarantine_malformed_files(warehouse, documents),
        )
    result = LoadResult({**result.counts, **input_counts.asDict()}, result.rows)
    return _publish(staging, staged_write, result, run and run.note(result.counts))


def quarantine_malformed_files(warehouse: Warehouse, documents: DataFrame) -> None:
    """Record malformed files in `malformed_files`, skipping those already listed."""
    malformed = snapshot_files.malformed_files(documents)
    warehouse.table("malformed_files").append_new(malformed, malformed.columns)


def quarantine_rejected_rows(
    warehouse: Warehouse,
    staging: DataFrame,
    run_time: datetime,
    run: JobRun | None = None,
) -> DataFrame:
    """Write staging rows with an unparseable count to `rejected_rows`, and return them."""
    return warehouse.record(
        "rejected_rows",
        run_time,
        rejected(staging).drop(upsert.VIDEO_KEY),
        run and run.run_id,
    )


def load_core(
    warehouse: Warehouse,
    videos: DataFrame,
    run_time: datetime,
    run: JobRun | None = None,
) -> LoadResult:
    """Upsert standardized videos, one row per id, into core."""
    core = warehouse.core
    if run and (counts := run.counts_in(core)):
        return LoadResult(counts)
    return publish_upsert(
        core,
        upsert.upsert_core(
            core.read_for_upsert(), upsert.with_audit_timestamps(videos, run_time)
        ),
        run=run,
    )


def load_history(
    warehouse: Warehouse,
    videos: DataFrame,
    run_time: datetime,
    run: JobRun | None = None,
) -> LoadResult:
    """Merge standardized videos, one row per id, into the SCD Type 2 history table."""
    table = warehouse.history
    if run and (counts := run.counts_in(table)):
        return LoadResult(counts)
    observations = videos.withColumn("valid_from", instant(run_time))
    return publish_versions(table, history.apply_observations, observations, run=run)


def publish_versions(
    table: HistoryTable,
    merge_fn: Callable[[DataFrame, DataFrame, int], DataFrame],
    incoming: DataFrame,
    metadata: CommitMetadata | None = None,
    run: JobRun | None = None,
    as_patch: bool = False,
    on_draft: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Replace the open versions with `merge_fn(open_versions, incoming, load_number)` in a single commit.

    By default all open versions are rewritten, which suits loads that cover most videos. For small batches, set
    `as_patch` to write only the incoming videos' versions. `on_draft` is called with the staged versions before
    they are published.
    """
    load_number = table.next_load
    open_versions = table.read_keys_of(incoming) if as_patch else table.read_open()
    versions, last_id = run_in_parallel(
        table.spark,
        lambda: merge_fn(open_versions, incoming, load_number),
        lambda: _last_version_id(table),
    )
    version_id = F.coalesce("version_id", last_id + 1 + F.monotonically_increasing_id())
    staged_write = table.draft_versions(
        versions.withColumn("version_id", version_id),
        PATCHES_PART if as_patch else MAIN_PART,
    )
    staged_df = table.read_draft(staged_write)
    totals = staged_df.selectExpr(
        f"count_if(opened_by_load = {load_number})",
        f"count_if(closed_by_load = {load_number})",
        "zeroifnull(max(version_id))",
    )
    (inserted, closed, max_staged_id), _ = run_in_parallel(
        table.spark, totals.first, lambda: on_draft and on_draft(staged_df)
    )
    counts = {"inserted": inserted, "closed": closed}
    metadata = {
        **(run.note(counts) if run else metadata or {}),
        _LAST_VERSION_ID_PROPERTY: max(last_id, max_staged_id),
    }
    if as_patch:
        table.publish_patch(staged_write, metadata)
    else:
        table.publish(staged_write, drop=[MAIN_PART, PATCHES_PART], notes=metadata)
    log.info("%s: %d versions inserted, %d closed", table.path, inserted, closed)
    return LoadResult(counts, history.with_load_actions(table.read(), load_number))


def _last_version_id(table: HistoryTable) -> int:
    """Return the highest version id. Every load saves it in the commit metadata, so only the first scans the table."""
    if _LAST_VERSION_ID_PROPERTY in table.notes:
        return table.notes[_LAST_VERSION_ID_PROPERTY]
    return table.read().select(F.zeroifnull(F.max("version_id"))).first()[0]
