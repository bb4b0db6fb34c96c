"""Export the core catalogue as CSV for spreadsheets and other databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import CORE_COLUMNS, TABLE_SCHEMAS
from reelhouse.sources.tables import MAIN_PART, Table

_CSV_SCHEMA = TABLE_SCHEMAS["core_videos"].replace("tags array<string>", "tags string")


def _export_table(spark: SparkSession, export_dir: str) -> Table:
    return Table(spark, export_dir, _CSV_SCHEMA, file_format="csv")


def export_catalogue(core_df: DataFrame, export_dir: str) -> str:
    """Write all core rows as standard CSV with a header and `tags` as a JSON array. Returns the output subdirectory.

    A rerun writes a new subdirectory and replaces the export atomically, so readers of the old one are not interrupted.
    """
    table = _export_table(core_df.sparkSession, export_dir)
    table.overwrite(core_df.select(*CORE_COLUMNS).withColumn("tags", F.to_json("tags")))
    return table.locate(table.parts[MAIN_PART][0])


def read_catalogue(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export with the core schema. CSV cannot distinguish null from empty strings, so both are empty."""
    df = _export_table(spark, export_dir).read()
    return df.withColumn("tags", F.from_json("tags", "array<string>")).fillna("")
