"""Process on-demand requests and write their results to the archive and the raw, core and history tables.

Batches are frequent and small relative to the tables, so only the rows of the affected videos are written.
Reads are limited to the batch's date partitions of the raw table and the open versions in history.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import JOB_ERRORS
from reelhouse.functions.names import extraction_key
from reelhouse.operators import fetch, history, results, upsert
from reelhouse.operators.envelopes import RECORDS_PER_CHUNK
from reelhouse.plans.archive import Archive
from reelhouse.plans.loads import publish_versions, verify_upsert
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel
from reelhouse.sources.tables import PATCHES_PART, DailyTable, CommitMetadata, Table
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RAW_VERSION_PROPERTY = "raw_extractions_version"


def raw_extractions(warehouse: Warehouse) -> DailyTable:
    """Return the append-only raw table of result chunks, partitioned by day. It is separate from staging."""
    return warehouse.daily("raw_extractions", "saved_at")


def read_raw(warehouse: Warehouse) -> DataFrame:
    """Read the raw table as one row per result, with the full payload in `raw_data`."""
    return results.reassemble_raw_rows(raw_extractions(warehouse).read())


def append_raw(warehouse: Warehouse, sheets: DataFrame) -> None:
    """Append results that are not yet in the raw table. Only their date partitions are checked for duplicates."""
    raw_extractions(warehouse).append_new(results.to_raw_rows(sheets), ["result_id"])


def quarantine_skipped_results(warehouse: Warehouse, sheets: DataFrame) -> None:
    """Write results with an unparseable count to `skipped_results`, for jobs that don't write the raw table."""
    skipped = sheets.where("NOT readable").drop("readable", "statistics")
    warehouse.table("skipped_results").append_new(skipped, ["result_id"])


def replace_in_core(
    warehouse: Warehouse, entries: DataFrame, notes: CommitMetadata | None = None
) -> DataFrame:
    """Upsert each video's latest entry into core, replacing the whole row. The write does not scan core.

    Returns the updated table, with each row's `action`.
    """
    core = warehouse.core
    existing = core.read()
    staged_write = core.draft(
        upsert.build_replacement_rows(existing.dtypes, entries), PATCHES_PART
    )
    load_result = verify_upsert(core, staged_write)
    core.publish_patch(staged_write, notes)
    log.info("%s: %d rows inserted or replaced", core.path, load_result.upserted)
    return upsert.apply_replacements(existing, load_result.rows)


def version_in_history(
    warehouse: Warehouse, entries: DataFrame, notes: CommitMetadata | None = None
) -> DataFrame:
    """Merge the entries into history and return that table. Per-result version counts come from the staged write."""
    table = warehouse.history
    load_number = table.next_load

    def write_version_counts(staged_df: DataFrame) -> None:
        opened_counts = (
            staged_df.where(f"opened_by_load = {load_number}")
            .groupBy("result_id")
            .count()
        )
        version_counts = (
            entries.select("result_id")
            .distinct()
            .join(opened_counts, "result_id", "left")
        )
        rows = version_counts.selectExpr(
            "result_id", f"{load_number}L AS load", "count"
        )
        counts_table = _version_counts_table(warehouse)
        counts_table.publish(
            counts_table.draft(rows.fillna(0), " ".join(_get_saved_date_range(entries)))
        )

    return publish_versions(
        table,
        history.apply_results,
        entries,
        notes,
        as_patch=True,
        on_draft=write_version_counts,
    ).rows


def _version_counts_table(warehouse: Warehouse) -> Table:
    """Return the table that counts the versions opened by each result. Parts are named after their results' date range.

    Counts are committed before history is published. If a load fails between the two commits, the later load's counts
    take precedence.
    """
    return warehouse.table(
        "result_counters", schema="result_id bigint, load bigint, count bigint"
    )


def _get_saved_date_range(rows: DataFrame) -> tuple[str, str]:
    """Return the minimum and maximum `saved_at` dates, or empty strings if there are no rows."""
    return rows.selectExpr(
        *(
            f"coalesce(string(date({agg_name}(saved_at))), '')"
            for agg_name in ("min", "max")
        )
    ).first()


def store_results(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Store a batch of results in the raw, core and history tables, and return each result's status and counts.

    A result is EMPTY if it has no videos, REJECTED if it has an unparseable count, and STORED otherwise; all are
    appended to the raw table. Appends are deduplicated by `result_id`, and core and history each record the last raw
    table version they processed. This gives exactly-once processing, even if batches overlap or a run is interrupted
    between table commits.
    """
    return _store_chunks(
        warehouse, results.to_chunks(results.deduplicate_results(batch))
    )


def _store_chunks(warehouse: Warehouse, sheets: DataFrame) -> DataFrame:
    _, (first_day, last_day) = run_in_parallel(
        warehouse.spark,
        partial(append_raw, warehouse, sheets),
        partial(_get_saved_date_range, sheets),
    )
    _sync_from_raw_table(warehouse)
    outcomes = results.get_first_chunks(sheets).select(
        "result_id",
        extraction_key("channel_handle", "saved_at").alias("extraction_key"),
        F.expr(
            "CASE WHEN videos_count = 0 THEN 'EMPTY' WHEN readable THEN 'STORED' ELSE 'REJECTED' END AS status"
        ),
        F.col("videos_count").alias("total_videos"),
    )
    counts_table = _version_counts_table(warehouse)
    version_counts = counts_table.read_parts(
        date_range
        for date_range in counts_table.parts
        if date_range[:10] <= last_day and first_day <= date_range[-10:]
    )
    inserted_counts = version_counts.groupBy("result_id").agg(
        F.max_by("count", "load").alias("count")
    )
    return outcomes.join(inserted_counts, "result_id", "left").selectExpr(
        *outcomes.columns,
        "if(status = 'STORED', total_videos, 0) AS upserted_count",
        "zeroifnull(count) AS inserted_count",
    )


def _sync_from_raw_table(warehouse: Warehouse) -> None:
    """Apply unprocessed raw rows to core and history. Both get the same rows unless an earlier run was interrupted."""
    raw_table = raw_extractions(warehouse)
    core_checkpoint, history_checkpoint = (
        table.notes.get(_RAW_VERSION_PROPERTY, 0)
        for table in (warehouse.core, warehouse.history)
    )
    entries_since = {
        version: materialize(
            results.entries(results.from_raw_rows(raw_table.read_since(version)))
        )
        for version in {core_checkpoint, history_checkpoint}
    }
    metadata = {_RAW_VERSION_PROPERTY: raw_table.version}
    run_in_parallel(
        warehouse.spark,
        partial(replace_in_core, warehouse, entries_since[core_checkpoint], metadata),
        partial(
            version_in_history, warehouse, entries_since[history_checkpoint], metadata
        ),
    )


def serve_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    pages: DataFrame,
    details: DataFrame,
    calls: DataFrame,
    sheet_size: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Process a batch of service requests, then archive and store successful responses according to their options.

    Rejected and failed requests write nothing. If archiving fails, the tables are still written, and no request is
    reported as `archived`. Returns each request's status and counts.
    """
    responses = fetch.build_service_responses(
        requests, pages, details, calls, sheet_size
    )

    def filter_successful(option: str) -> DataFrame:
        return responses.where(f"http_status = 200 AND {option}").drop(
            "http_status", "save_to_file", "save_to_store"
        )

    archived, store_outcomes = run_in_parallel(
        warehouse.spark,
        partial(_try_to_archive, warehouse, filter_successful("save_to_file")),
        partial(_store_chunks, warehouse, filter_successful("save_to_store")),
    )
    return (
        results.get_first_chunks(responses)
        .join(store_outcomes, "result_id", "left")
        .selectExpr(
            "result_id AS request_id",
            "http_status",
            "videos_count AS videos_retrieved",
            f"http_status = 200 AND save_to_file AND {archived} AS archived",
            "zeroifnull(upserted_count) AS core_upserts",
            "zeroifnull(inserted_count) AS history_inserts",
        )
    )


def _try_to_archive(warehouse: Warehouse, sheets: DataFrame) -> bool:
    try:
        Archive(warehouse).save_sheets(sheets)
    except JOB_ERRORS:
        log.exception("the results could not be archived")
        return False
    return True
