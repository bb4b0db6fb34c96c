"""Read and write bucketed Parquet directories, so that joins on the bucket column avoid a shuffle.

Spark only supports bucketing through its catalog, so each directory is temporarily registered as a uniquely named
external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, path: str, bucket_col: str, num_buckets: int) -> None:
    """Write to a new bucketed directory. Repartition to match first: each task writes one file per bucket it holds."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`. The bucket column and count must match those used to write it."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
