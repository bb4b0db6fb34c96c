"""Read input tables, each stored in the data directory as a Parquet file or directory named `{table}.parquet`."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import STORED_TABLES, TABLE_SCHEMAS


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Raise FileNotFoundError if it is missing."""
    path = input_path(data_dir, table)
    try:
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no input table at {path}") from error
        raise


def read_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the staging, core and history tables from `data_dir`, keyed by table name."""
    return {table: read_input(spark, data_dir, table) for table in STORED_TABLES}


def read_fetches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fetch requests, playlist pages and video responses from `data_dir`."""
    return [
        read_input(spark, data_dir, table)
        for table in ("fetch_requests", "playlist_pages", "video_responses")
    ]
