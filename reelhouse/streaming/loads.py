"""Streaming jobs that incrementally load the staging, core and history layers."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import history
from reelhouse.operators.keyed import deduplicate_by_key
from reelhouse.operators.standardize import cast_raw_fields, trackable
from reelhouse.operators.upsert import merge_file_records
from reelhouse.plans.loads import quarantine_malformed_files
from reelhouse.schemas import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    RECORD_KEY,
    STANDARD_FIELDS,
    TABLE_SCHEMAS,
    TRACKED_FIELDS,
)
from reelhouse.session import cached, run_in_parallel
from reelhouse.sources import snapshot_files
from reelhouse.sources.tables import (
    PATCHES_PART,
    StagedWrite,
    KeyedTable,
    CommitMetadata,
)
from reelhouse.sources.warehouse import CLOSED_PART
from reelhouse.streaming.runner import BATCH_LIMIT_OPTIONS, StreamJob

_VIDEO_KEY = ["video_id"]


class StagingStream(StreamJob):
    """Upserts incoming snapshot files into staging, counting the records merged into each row in `records_applied`."""

    name = "staging_stream"
    source = "snapshot_files"
    arrival = "modified_at"

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed(
            "staging_videos",
            _VIDEO_KEY,
            f"{TABLE_SCHEMAS['staging_videos']}, records_applied bigint",
        )

    def watch_loose_files(self, folder: str) -> DataFrame:
        """Like `watch`, but stream a folder of individual JSON files instead of bundles."""
        reader = self.spark.readStream.options(
            **snapshot_files.LOOSE_FILE_OPTIONS, **BATCH_LIMIT_OPTIONS
        )
        return snapshot_files.as_file_rows(
            reader.load(str(folder), "binaryFile", snapshot_files.LOOSE_FILE_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return snapshot_files.parse_documents(stream_df)

    def apply(
        self,
        batch_df: DataFrame,
        batch_key: str,
        table: KeyedTable,
        notes: CommitMetadata,
    ) -> None:
        with cached(batch_df) as documents_df:
            records_df = snapshot_files.explode_records(documents_df)
            staged, _ = run_in_parallel(
                self.spark,
                lambda: table.draft(
                    merge_file_records(table.read_keys_of(records_df), records_df).drop(
                        "action"
                    ),
                    PATCHES_PART,
                ),
                lambda: quarantine_malformed_files(self.warehouse, documents_df),
            )
        table.publish_patch(staged, notes)

    def result(self) -> DataFrame:
        return self.table.read().fillna(0, ["records_applied"])


class _FeedStream(StreamJob):
    """Base class for feed streams. Rejects records with a missing ID or an unparseable count."""

    source = "video_snapshots"
    arrival = "landed_at"
    # The columns of valid records that are passed to `draft_patch`.
    needed: tuple[str, ...]

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the rows to cache, so its files are read only once. Keeps all rows by default."""
        return batch_df

    @abstractmethod
    def draft_patch(
        self, valid_df: DataFrame, existing_df: DataFrame, table: KeyedTable
    ) -> StagedWrite:
        """Stage the changes from applying a batch's valid, standardized records to their videos' existing rows."""

    def apply(
        self,
        batch_df: DataFrame,
        batch_key: str,
        table: KeyedTable,
        notes: CommitMetadata,
    ) -> None:
        flagged_df = self.condense(batch_df).withColumn(
            "rejected", F.when(~trackable(), F.struct(*batch_df.columns))
        )
        with cached(
            cast_raw_fields(flagged_df).select(*self.needed, "rejected")
        ) as records_df:
            valid_df = records_df.where("rejected IS NULL").drop("rejected")
            # One write fills the cache while the table's files are listed. Concurrent writes would each read the batch.
            existing_df, _ = run_in_parallel(
                self.spark,
                lambda: table.read_keys_of(valid_df),
                lambda: self._rejected.patch(
                    records_df.where("rejected IS NOT NULL").select("rejected.*")
                ),
            )
            staged = self.draft_patch(valid_df, existing_df, table)
        table.publish_patch(staged, notes)

    @property
    def _rejected(self) -> KeyedTable:
        return self.warehouse.keyed(
            f"{self.name}_rejected", RECORD_KEY, TABLE_SCHEMAS[self.source]
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated rejected records with their raw values."""
        return deduplicate_by_key(self._rejected.read(), RECORD_KEY)


class CoreStream(_FeedStream):
    """Maintains each video's latest record by extraction time in `live_core`, even if records arrive out of order.

    The query is stateless. Each batch is reduced to one row per video and merged with those videos' existing rows,
    which store their feed position. The min and max aggregates are unaffected by duplicates and arrival order.
    """

    name = "core_stream"
    _COLUMNS = (
        *STANDARD_FIELDS,
        "channel_handle",
        "extracted_at",
        "created_at",
        "updated_at",
    )
    _SCHEMA = f"{TABLE_SCHEMAS['core_videos']}, extracted_at timestamp_ntz, extraction_id bigint, list_pos int"
    needed = (*_COLUMNS, *RECORD_KEY)

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed("live_core", _VIDEO_KEY, self._SCHEMA)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the latest valid row per video, plus one row per rejected record."""
        timestamped_df = batch_df.selectExpr(
            "*", "landed_at AS created_at", "landed_at AS updated_at"
        )
        return self._newest(timestamped_df, F.when(~trackable(), F.struct(*RECORD_KEY)))

    def draft_patch(
        self, valid_df: DataFrame, existing_df: DataFrame, table: KeyedTable
    ) -> StagedWrite:
        if table.parts:
            valid_df = self._newest(
                valid_df.unionByName(existing_df.select(*self.needed))
            )
        return table.draft(valid_df, PATCHES_PART)

    @staticmethod
    def _newest(rows: DataFrame, *extra_keys: Column) -> DataFrame:
        record_struct = F.struct(*rows.drop("created_at", "updated_at").columns)
        return (
            rows.groupBy(*_VIDEO_KEY, *extra_keys)
            .agg(
                F.max_by(record_struct, F.struct(*EVENT_ORDER)).alias("newest"),
                F.min("created_at").alias("created_at"),
                F.max("updated_at").alias("updated_at"),
            )
            .select("newest.*", "created_at", "updated_at")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*self._COLUMNS)


class HistoryStream(_FeedStream):
    """Applies SCD Type 2 changes to `live_history` in arrival order.

    A record is stale if it was extracted before one already processed for the same video. Open versions are the only
    state. Closed versions and stale records go to separate append-only partitions that later batches never read.
    """

    name = "history_stream"
    _COLUMNS = ("video_id", "version_no", *TRACKED_FIELDS, "valid_from", "valid_to")
    _SCHEMA = """
        video_id string, version_no int, title string, description string, duration_seconds bigint, view_count bigint,
        like_count bigint, comment_count bigint, thumbnail_url string, content_type string,
        valid_from timestamp_ntz, valid_to timestamp_ntz,
        seen struct<extracted_at timestamp_ntz, landed_at timestamp_ntz, extraction_id bigint, list_pos int>"""
    _STALE = "stale"
    needed = ("video_id", *TRACKED_FIELDS, "extracted_at", *ARRIVAL_ORDER)

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed("live_history", _VIDEO_KEY, self._SCHEMA)

    def draft_patch(
        self, valid_df: DataFrame, existing_df: DataFrame, table: KeyedTable
    ) -> StagedWrite:
        changes_df = history.apply_scd2_changes(existing_df, valid_df)
        part = (
            F.when(F.isnull("version_no"), self._STALE)
            .when(F.isnull("valid_to"), PATCHES_PART)
            .otherwise(CLOSED_PART)
        )
        return table.draft(changes_df, part)

    def stale(self) -> DataFrame:
        """Return the standardized records that were skipped as stale."""
        return deduplicate_by_key(
            self.table.read_parts([self._STALE]).select(
                "seen.*", "video_id", *TRACKED_FIELDS
            ),
            RECORD_KEY,
        )

    def result(self) -> DataFrame:
        table = self.table
        return (
            table.read_parts([CLOSED_PART])
            .unionByName(table.read())
            .select(*self._COLUMNS)
        )
