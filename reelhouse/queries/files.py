"""Queries that read, audit, write and load JSON snapshot files, and export the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import envelopes, landing
from reelhouse.plans import export, ingest, loads, transform
from reelhouse.queries import FIRST_REFRESH
from reelhouse.scratch import new_scratch_path
from reelhouse.sources.inputs import input_path, read_input
from reelhouse.sources.snapshot_files import land_bundles, parse_documents, read_bundles
from reelhouse.sources.warehouse import Warehouse


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bundles(spark, input_path(data_dir, "snapshot_files"))


def read_snapshot_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Land the files and read them back as one flat table of raw records.

    Three writer versions have produced records with 15, 10 or 7 fields; this aligns them to a single schema.
    """
    warehouse = Warehouse.scratch(spark)
    inbox_dir = warehouse.path("inbox")
    land_bundles(_read_snapshot_files(spark, data_dir), inbox_dir)
    return transform.read_records(warehouse, read_bundles(spark, inbox_dir), strict)


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that are malformed, empty, incorrectly named or inconsistent with their header.

    Loads skip malformed files and accept those with a wrong record count, so this audit is what exposes writer bugs.
    """
    return landing.audit_files(_read_snapshot_files(spark, data_dir))


def latest_snapshot_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest file by name, with its extraction date and ids.

    The file name contains the extraction time, which, unlike the modification time, is preserved by copying.
    """
    return landing.get_latest_files(_read_snapshot_files(spark, data_dir))


def snapshot_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field in the landed records is missing, null, a string, a number or another type.

    Reading with an explicit schema hides new fields and type changes. This shows such schema drift and when it began.
    """
    return landing.profile_field_types(_read_snapshot_files(spark, data_dir))


def write_snapshot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as JSON envelopes and read them back as one row per extraction.

    Intended for consumers that need one document per extraction. The round trip is lossless.
    """
    feed = read_input(spark, data_dir, "video_snapshots")
    return ingest.export_feed(
        Warehouse.scratch(spark), feed, ["video_id", "title", "view_count"]
    ).selectExpr(
        *envelopes.EXTRACTION_KEY,
        "file_name",
        "total_videos",
        "videos.video_id AS video_ids",
        "videos.title AS titles",
        "videos.view_count AS view_counts",
    )


def transform_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write standardized documents to a processed folder and return one summary per well-formed file.

    Intended for consumers that need typed values in the original document structure.
    """
    return landing.summarize_documents(
        transform.transform_files(
            Warehouse.scratch(spark), _read_snapshot_files(spark, data_dir)
        )
    )


def load_staging_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into staging and return the resulting table with each row's action.

    A record updates only the fields it contains, so a file with fewer fields doesn't erase previously loaded values.
    """
    return loads.load_files(
        Warehouse.scratch(spark).adopt(data_dir, "staging_videos"),
        _read_snapshot_files(spark, data_dir),
    ).rows


def export_staging_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_REFRESH
) -> DataFrame:
    """Export staging as loadable snapshot files by channel and read back each file's header and video ids.

    Use this to transfer staging to another warehouse, or to create a backup that the regular file load can restore.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "staging_videos")
    ingest.export_staging(warehouse, warehouse.path("export"), run_time)
    return parse_documents(read_bundles(spark, warehouse.path("export"))).selectExpr(
        "file_name",
        "channel_handle",
        "extraction_date",
        "bigint(declared_total) AS total_videos",
        "videos.video_id AS video_ids",
    )


def export_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the core table as standard CSV and read the catalogue back from those files.

    Intended for spreadsheets and other databases. The round trip loses only the distinction between nulls and
    empty strings.
    """
    output_dir = new_scratch_path(spark, "catalogue")
    export.export_catalogue(read_input(spark, data_dir, "core_videos"), output_dir)
    return export.read_catalogue(spark, output_dir)
