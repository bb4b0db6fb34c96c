"""Table-level jobs that rebuild, correct and repair an SCD Type 2 history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import IntegrityError
from reelhouse.operators import history, history_reads
from reelhouse.operators.keyed import semi_join
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel, sized_for
from reelhouse.sources.tables import PATCHES_PART, KeyedTable
from reelhouse.sources.warehouse import Warehouse


def event_history(warehouse: Warehouse) -> KeyedTable:
    """Return the event-time history table, which is derived only from the feed."""
    return warehouse.keyed("event_history", ["video_id"])


def verify_one_open_version(versions_df: DataFrame) -> None:
    """Raise `IntegrityError` unless every video has exactly one open version."""
    open_counts_df = versions_df.groupBy("video_id").agg(
        F.expr("count_if(valid_to IS NULL) AS open_versions")
    )
    violation = open_counts_df.where("open_versions <> 1").first()
    if violation:
        raise IntegrityError(
            f"video {violation.video_id} would have {violation.open_versions} open versions"
        )


def rebuild_history(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Rebuild `event_history` from the full feed and return it."""
    table = event_history(warehouse)
    with sized_for(feed_df):
        staged_write = table.draft(history.rebuild(feed_df))
        verify_one_open_version(table.read_draft(staged_write))
    table.publish(staged_write, drop=table.parts)
    return table.read()


def correct_history(
    warehouse: Warehouse, feed_df: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Merge late-arriving feed records into `event_history` and return the versions that changed.

    Only the affected videos are rebuilt and written as a patch; files for other videos are not rewritten.
    """
    table = event_history(warehouse)
    existing_df = table.read()
    with sized_for(feed_df):
        staged_write = table.draft(
            history.rebuild_affected(feed_df, late_df), PATCHES_PART
        )
        corrected_df = table.read_draft(staged_write)
        verify_one_open_version(corrected_df)
        replaced_df = semi_join(
            existing_df, corrected_df.where("valid_to IS NULL"), ["video_id"]
        )
        changes_df = materialize(history.compare_histories(replaced_df, corrected_df))
        table.publish_patch(staged_write)
    return changes_df


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite the history table with its repaired versions and return them.

    Versions missing an id or `valid_from` are moved to `undated_versions` first.
    """
    table = warehouse.history
    existing_df = table.read()
    invalid_df = existing_df.where(f"NOT ({history_reads.HAS_ID_AND_VALID_FROM})")
    staged_write, _ = run_in_parallel(
        warehouse.spark,
        lambda: table.draft_versions(history_reads.repair_versions(existing_df)),
        lambda: warehouse.table("undated_versions").append_new(
            invalid_df, ["version_id"]
        ),
    )
    repaired_df = table.read_draft(staged_write)
    verify_one_open_version(repaired_df)
    table.publish(staged_write, drop=table.parts)
    return repaired_df


def restore_core(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Restore core to a point in time from history, for example after data loss or a bad load detected late.

    History is not modified, and the replaced core remains readable as the table's previous version.
    """
    core = warehouse.core
    core.overwrite(history_reads.core_as_of(warehouse.history.read(), as_of))
    return core.read()
