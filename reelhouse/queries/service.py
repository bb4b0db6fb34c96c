"""Queries for the on-demand service and the tables it writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import null_to_empty_array
from reelhouse.operators import results
from reelhouse.plans import service
from reelhouse.schemas import SERVICE_TRACKED_FIELDS
from reelhouse.session import run_in_parallel
from reelhouse.sources.inputs import read_fetches, read_input
from reelhouse.sources.warehouse import Warehouse


def _read_result_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.to_chunks(
        results.deduplicate_results(read_input(spark, data_dir, "service_extractions"))
    )


def _apply_results(
    spark: SparkSession,
    data_dir: str,
    table: str,
    write_fn: Callable[[Warehouse, DataFrame], DataFrame],
) -> DataFrame:
    """Apply parseable results to `table` with `write_fn`, quarantine the rest and return the updated table."""
    warehouse = Warehouse.scratch(spark).adopt(data_dir, table)
    chunks = _read_result_chunks(spark, data_dir)
    updated_df, _ = run_in_parallel(
        spark,
        lambda: write_fn(warehouse, results.entries(chunks)),
        lambda: service.quarantine_skipped_results(warehouse, chunks),
    )
    return updated_df


def raw_extraction_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each result's full payload to the raw table and return the table with video IDs parsed from the JSON.

    Core and history are derived from this table, and rejected results can be looked up in it.
    """
    warehouse = Warehouse.scratch(spark)
    service.append_raw(warehouse, _read_result_chunks(spark, data_dir))
    raw = service.read_raw(warehouse).drop("data_source", "readable")
    video_ids = F.from_json("raw_data", "videos array<struct<video_id string>>")[
        "videos"
    ]["video_id"]
    return raw.withColumn("video_ids", null_to_empty_array(video_ids))


def core_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the results' videos into core, replacing whole rows, and return the table with each row's action.

    The service provides only ten fields, so columns populated only by scheduled loads become null.
    """
    return _apply_results(spark, data_dir, "core_videos", service.replace_in_core)


def history_apply_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version the results' videos on title and count changes, and return the full history.

    Each result is compared with the preceding state, so a duplicate ID within it can leave two open versions.
    """
    return _apply_results(
        spark, data_dir, "video_history", service.version_in_history
    ).select(
        "stored_version_id",
        "result_id",
        "list_pos",
        "video_id",
        "channel_handle",
        *SERVICE_TRACKED_FIELDS,
        "valid_from",
        "valid_to",
    )


def store_service_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write results to the raw, core and history tables, and return each result's status and counters.

    A result with an unparseable count is kept in raw, leaves core and history unchanged,
    and does not block other results.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "core_videos", "video_history")
    return service.store_results(
        warehouse, read_input(spark, data_dir, "service_extractions")
    )


def service_channel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quota check, fetch, archive and store steps, and return each service request's status and counters.

    Runs the on-demand service as a batch job and reports the HTTP status each caller would receive.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "core_videos", "video_history")
    return service.serve_requests(
        warehouse,
        *read_fetches(spark, data_dir),
        read_input(spark, data_dir, "api_calls"),
    )
