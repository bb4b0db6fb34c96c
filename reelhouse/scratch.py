"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelhouse.errors import ReelhouseError
from reelhouse.session import on_cluster
from reelhouse.sources.files import Folder

_SCRATCH_LOCK = threading.Lock()
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    with _SCRATCH_LOCK:
        sc = spark.sparkContext
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if on_cluster(spark):
            raise ReelhouseError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="reelhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_SCOPE_FOLDER.get() or scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Provide a dedicated scratch directory for a job or micro-batch and delete it on exit.

    Published tables are not affected, but DataFrames built inside the block must not be used outside it.
    """
    with Folder(spark, scratch_root(spark)).temporary_subfolder() as scope_dir:
        token = _SCOPE_FOLDER.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch storage, where it survives executor loss.

    Uses Parquet so that downstream steps can prune columns and the planner has a size estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
