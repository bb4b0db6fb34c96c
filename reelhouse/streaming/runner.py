"""Run streaming jobs on a file source and replay historical data through them."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.functions.timestamps import instant
from reelhouse.schemas import TABLE_SCHEMAS
from reelhouse.scratch import new_scratch_path, scratch_scope
from reelhouse.sources.tables import CommitMetadata, Table
from reelhouse.sources.warehouse import Warehouse

# Process backlogs in micro-batches of roughly this size so that each fits in cluster memory.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(16 << 30)}


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to warehouse tables with exactly-once semantics.

    Spark's checkpoint prevents data loss but retries the last batch after a failure. The job's `table` is therefore
    committed last and records the batch key, committed batches are skipped, and all earlier writes are idempotent.
    """

    name: str
    # The source table, its arrival time column, and the columns to read (all by default).
    source: str
    arrival: str
    columns: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @property
    @abstractmethod
    def table(self) -> Table:
        """The table whose commit marks a batch as complete."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its batches are passed to `apply`. Returns it unchanged by default."""
        return stream_df

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, batch_key: str, table: Table, notes: CommitMetadata
    ) -> None:
        """Write a batch, ending with a single commit of `notes` to `table`. `batch_key` is stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    @property
    def schema(self) -> StructType:
        """The declared schema of the input stream."""
        source_schema = StructType.fromDDL(TABLE_SCHEMAS[self.source])
        return StructType(
            [source_schema[name] for name in self.columns or source_schema.names]
        )

    def watch(self, folder: str, **options: str) -> DataFrame:
        """Stream Parquet files as they arrive in a folder. `options` can override the batch size."""
        options = (
            options
            if "maxFilesPerTrigger" in options
            else BATCH_LIMIT_OPTIONS | options
        )
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(str(folder))
        )

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if `every` is a trigger interval such as '1 minute'."""
        checkpoint = checkpoint or self.warehouse.path(f"checkpoints/{self.name}")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", checkpoint)
            .foreachBatch(self._apply_once)
            .start()
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless already committed. Its key includes the query ID, as new checkpoints reset batch IDs."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id} {batch_id}"
        table = self.table
        if table.notes.get(self.name) == batch_key:
            # The batch is already committed, but it must still be evaluated to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_key, table, {self.name: batch_key})


def deliveries(
    df: DataFrame, arrival_col: str, max_batches: int
) -> Iterator[DataFrame]:
    """Split `df` by arrival time into at most `max_batches` batches of roughly equal size, earliest first."""
    quantiles = [k / max_batches for k in range(1, max_batches)]
    boundaries = (
        df.select(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or [])):
        yield df.where(F.col(arrival_col) <= instant(boundary))
        df = df.where(F.col(arrival_col) > instant(boundary))
    yield df


def replay(job: StreamJob, df: DataFrame, restarts: int = 1) -> DataFrame:
    """Backfill a job from historical rows and return its result.

    Rows are fed to the job in batches, in arrival order. The query stops after each batch and restarts from its
    checkpoint for the next.
    """
    replay_dir = new_scratch_path(job.spark, "replay")
    for batch_df in deliveries(df.select(job.schema.names), job.arrival, restarts + 1):
        batch_df.write.mode("append").parquet(f"{replay_dir}/inbox")
        job.start(
            job.watch(f"{replay_dir}/inbox"), f"{replay_dir}/checkpoint"
        ).awaitTermination()
    return job.result()
