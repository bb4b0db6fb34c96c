"""Jobs that read or standardize raw input and quarantine invalid files and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import landing
from reelhouse.operators.copies import drop_sparse_duplicates
from reelhouse.operators.keyed import deduplicate_by_key, union_by_name
from reelhouse.operators.standardize import rejected, standardize
from reelhouse.plans.loads import quarantine_malformed_files
from reelhouse.schemas import RECORD_KEY
from reelhouse.session import cached, run_in_parallel
from reelhouse.sources import snapshot_files
from reelhouse.sources.warehouse import Warehouse


def read_records(
    warehouse: Warehouse, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse snapshot files into raw records.

    Malformed files are recorded in `malformed_files` or, if `strict`, raise an error.
    """
    documents = snapshot_files.parse_documents(files)
    if strict:
        snapshot_files.require_well_formed(documents)
    else:
        quarantine_malformed_files(warehouse, documents)
    return snapshot_files.explode_records(documents).drop("modified_at", "field_names")


def standardize_feed(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> DataFrame:
    """Deduplicate and standardize the feed's records.

    Records with an unparseable count are quarantined unchanged in `rejected_records` or, if `strict`, raise an error
    when the result is evaluated.
    """
    tasks = [lambda: drop_sparse_duplicates(feed, RECORD_KEY)]
    if not strict:
        quarantine_table = warehouse.table("rejected_records")
        tasks.append(
            lambda: quarantine_table.append_new(
                deduplicate_by_key(rejected(feed), RECORD_KEY), RECORD_KEY
            )
        )
    return standardize(run_in_parallel(warehouse.spark, *tasks)[0], strict)


def transform_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Standardize whole documents into the JSON table `processed_files`, preserving their header and nesting.

    Files that are malformed or contain an unparseable count are recorded in `unprocessed_files`. Writes are
    idempotent by file name. Returns all processed and failed documents.
    """
    processed = warehouse.table("processed_files", file_format="json")
    unprocessed = warehouse.table("unprocessed_files")
    with cached(
        landing.standardize_documents(snapshot_files.parse_documents(files))
    ) as documents:
        failures = documents.where("status <> 'OK'").drop("total_videos", "videos")
        run_in_parallel(
            warehouse.spark,
            lambda: processed.append_new(
                documents.where("status = 'OK'"), ["file_name"]
            ),
            lambda: unprocessed.append_new(failures, ["file_name"]),
        )
    return union_by_name(
        processed.read(), unprocessed.read().where("status = 'FAILED'")
    )
