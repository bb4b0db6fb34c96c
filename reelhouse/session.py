"""SparkSession builders and job execution utilities."""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

TASK_ROWS_SETTING = "spark.reelhouse.taskRows"
_DEFAULT_TASK_ROWS = 200_000

# Recommended settings. They only affect performance: results are the same in a default session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, fixed overhead dominates: spread small inputs across all cores and reduce local file I/O costs.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g -XX:MetaspaceSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("reelhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small datasets, using all cores by default."""
    cores = cores or os.cpu_count()
    local_settings = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def on_cluster(spark: SparkSession) -> bool:
    """Return whether the session uses a non-local master."""
    return not spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed for `row_count` rows so that each partition can be sorted in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def _scan_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def scan_settings(spark: SparkSession, row_count: float) -> dict[str, str]:
    """Return overrides that scale up scan partitions for `row_count` rows without affecting shuffles or buckets."""
    num_tasks = required_task_count(spark, row_count)
    return (
        {_SCAN_PARTITIONS_SETTING: str(num_tasks)}
        if _scan_partitions(spark) < num_tasks
        else {}
    )


@contextmanager
def sized_for(rows: DataFrame, row_count: int | None = None) -> Iterator[None]:
    """Temporarily increase scan and shuffle partition counts to fit `rows`. Counts are never decreased.

    Spark splits files by compressed size, which is a poor proxy for row count when the same text repeats daily.
    Triggers a count unless `row_count` is provided.
    """
    spark = rows.sparkSession
    num_tasks = required_task_count(
        spark, rows.count() if row_count is None else row_count
    )
    current = {
        _SCAN_PARTITIONS_SETTING: _scan_partitions(spark),
        "spark.sql.shuffle.partitions": shuffle_partitions(spark),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions(
            spark
        ),
    }
    with temporary_settings(
        spark,
        {key: str(num_tasks) for key, count in current.items() if count < num_tasks},
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from report rows. Using Arrow produces a local relation of known size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
