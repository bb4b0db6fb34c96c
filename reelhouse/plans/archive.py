"""The archive of service results: channel files, daily files, manifests and daily logs.

One file per result would not scale to billions of results, so the "files" are logical: each is a JSON line or a row
that stores its own path. A narrow Parquet index of all results serves listing and statistics queries.
"""

import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import __version__
from reelhouse.functions import names
from reelhouse.functions.timestamps import instant
from reelhouse.operators import archive
from reelhouse.operators.keyed import (
    latest,
    deduplicate_by_key,
    semi_join,
    upsert_by_key,
    union_by_name,
    anti_join,
)
from reelhouse.operators.results import (
    CHUNK_KEY,
    to_chunks,
    deduplicate_results,
    get_first_chunks,
    reassemble_results,
)
from reelhouse.schemas import SAVE_ORDER
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel, create_local_df
from reelhouse.sources.tables import DailyTable, KeyedTable, Table
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DOCUMENT_AREAS = ("channels", "daily_extractions")
AREAS = (*_DOCUMENT_AREAS, "metadata", "logs")
LOG_RETENTION_DAYS = 30


@dataclass(frozen=True)
class Archive:
    """An archive that maintains the given areas. `areas` and `channel_buckets` must not change once it is created.

    Channel files are hash-partitioned by channel into `channel_buckets` folders, so reading a channel scans only one.
    """

    warehouse: Warehouse
    areas: Sequence[str] = AREAS
    channel_buckets: int = 8

    @property
    def index(self) -> Table:
        """The index table, with one narrow row per archived result."""
        return self.warehouse.table("archive/index")

    @property
    def manifests(self) -> KeyedTable:
        """The manifest table, with one row per channel."""
        return self.warehouse.keyed("archive/metadata", ["channel"])

    @property
    def log(self) -> DailyTable:
        """The log table, with one entry per archived result, partitioned by day."""
        return self.warehouse.daily("archive/logs", "log_day")

    @property
    def _channels(self) -> Table:
        return self.warehouse.table("archive/channels", file_format="json")

    @property
    def _daily(self) -> DailyTable:
        return self.warehouse.daily(
            "archive/daily_extractions", "day", file_format="json", sort_by=["channel"]
        )

    def save(self, results_df: DataFrame) -> None:
        """Archive the results that aren't archived yet."""
        if any(area in _DOCUMENT_AREAS for area in self.areas):
            self.save_sheets(to_chunks(deduplicate_results(results_df)))
        else:
            # Only the totals are stored, so drop the video arrays before the shuffle.
            self.save_sheets(deduplicate_results(to_chunks(results_df).drop("videos")))

    def save_sheets(self, chunks_df: DataFrame) -> None:
        """Like `save`, for results that are already deduplicated and split into chunks.

        The areas are written in parallel and the index is published last. After a failure the same results are
        treated as new again, and every area's write is safe to retry.
        """
        index = self.index
        new_df = (
            anti_join(chunks_df, index.read(), ["result_id"])
            if index.parts
            else chunks_df
        )
        enriched_df = materialize(archive.with_archive_metadata(new_df))
        documents_df = _to_archive_documents(enriched_df)
        entries_df = archive.to_index_entries(enriched_df)
        all_entries_df = (
            index.read().unionByName(entries_df) if index.parts else entries_df
        )
        writers = {
            "channels": partial(self._write_channel_files, documents_df),
            "daily_extractions": partial(
                self._write_daily_files, documents_df, entries_df, all_entries_df
            ),
            "metadata": partial(self._write_manifests, entries_df, all_entries_df),
            "logs": partial(self._write_log, entries_df),
        }
        steps = [
            partial(index.draft, entries_df),
            *[writers[area] for area in self.areas],
        ]
        index.publish(run_in_parallel(self.warehouse.spark, *steps)[0])

    def _write_channel_files(self, documents_df: DataFrame) -> None:
        """Write channel files append-only. Readers use the index to resolve which result a path holds."""
        bucket = F.pmod(F.crc32("channel"), F.lit(self.channel_buckets))
        files_df = documents_df.withColumn(
            "path", names.channel_path("channel", "file_name")
        )
        table = self._channels
        table.publish(table.draft(files_df, bucket, sort_by=["channel"], gather=True))

    def _write_daily_files(
        self, documents_df: DataFrame, entries_df: DataFrame, all_entries_df: DataFrame
    ) -> None:
        """Write the latest document per channel and day.

        The latest results are selected from narrow index rows, so superseded documents are not written.
        """
        table = self._daily
        if days := table.stored_days_of(entries_df):
            entries_df = entries_df.unionByName(
                all_entries_df.where(F.col("day").isin(*map(date.fromisoformat, days)))
            )
        latest_df = semi_join(
            documents_df,
            latest(entries_df, archive.DAILY_FILE_KEY, SAVE_ORDER),
            ["result_id"],
        )
        files_df = latest_df.withColumn("path", names.daily_path("channel", "day"))
        table.replace_days(
            upsert_by_key(table.read_parts(days), files_df, archive.DAILY_FILE_KEY)
            if days
            else files_df
        )

    def _write_manifests(
        self, entries_df: DataFrame, all_entries_df: DataFrame
    ) -> None:
        table = self.manifests
        if table.parts:
            entries_df = semi_join(
                all_entries_df, entries_df.select("channel").distinct(), ["channel"]
            )
        table.patch(archive.manifests(entries_df))

    def _write_log(self, entries_df: DataFrame) -> None:
        table = self.log
        if days := table.stored_days_of(entries_df.withColumnRenamed("day", "log_day")):
            existing_df = table.read_parts(days)
            table.append(
                archive.build_log_entries(
                    anti_join(entries_df, existing_df, ["result_id"]), existing_df
                )
            )
        else:
            table.append(archive.build_log_entries(entries_df))

    def _index_of(self, handle: str) -> DataFrame:
        return self.index.read().where(F.col("channel") == handle.lower())

    def channel_files(self, handle: str | None = None) -> DataFrame:
        """Return one row per document for the given channel, or for all channels."""
        if handle is None:
            chunks_df = self._channels.read()
            index_df = self.index.read()
        else:
            bucket = zlib.crc32(handle.lower().encode()) % self.channel_buckets
            chunks_df = self._channels.read_parts([str(bucket)])
            index_df = self._index_of(handle)
        return reassemble_results(
            deduplicate_by_key(
                semi_join(chunks_df, archive.channel_files(index_df), ["result_id"]),
                CHUNK_KEY,
            )
        )

    def channel_listing(self, handle: str) -> DataFrame:
        """List a channel's files, ranked newest first, using only the index."""
        return archive.channel_listing(self._index_of(handle))

    def manifest(self, handle: str) -> DataFrame:
        """Return a channel's manifest, or an empty DataFrame if the channel has never been archived."""
        return self.manifests.read().where(F.col("channel") == handle.lower())

    def look_up(self, handles_df: DataFrame) -> DataFrame:
        """Return the summary and latest results for each `asked_handle`, using only the manifests."""
        return archive.look_up_manifests(handles_df, self.manifests.read())

    def daily_files(self, day: date | None = None) -> DataFrame:
        """Return each channel's latest document for the given day, or for every day, one row per document."""
        return reassemble_results(self._daily_sheets(day))

    def _daily_sheets(self, day: date | None = None) -> DataFrame:
        return self._daily.read() if day is None else self._daily.read_days(day)

    def daily_listing(self, day: date | None = None) -> DataFrame:
        """List the daily files for the given day, or for every day, ranked newest first."""
        index_df = (
            self.index.read()
            if day is None
            else self.index.read().where(F.col("day") == day)
        )
        return archive.daily_listing(
            get_first_chunks(self._daily_sheets(day)), index_df
        )

    def inventory(self) -> DataFrame:
        """Return one row per path with its write count, the result that wrote it and its actual `entries` count."""
        channel_files_df = archive.channel_files(
            get_first_chunks(self._channels.read())
        )
        history_size = F.array_size("extraction_history").cast("bigint")
        entry_counts_df = union_by_name(
            channel_files_df.selectExpr("path", "videos_count AS entries"),
            get_first_chunks(self._daily_sheets()).selectExpr(
                "path", "videos_count AS entries"
            ),
            self.manifests.read().select(
                names.manifest_path("channel").alias("path"),
                history_size.alias("entries"),
            ),
            self.log.read()
            .groupBy(names.log_path("log_day").alias("path"))
            .agg(F.count("*").alias("entries")),
        )
        return archive.writes_by_path(self.index.read()).join(entry_counts_df, "path")

    def expire_logs(
        self, run_time: datetime, days_to_keep: int = LOG_RETENTION_DAYS
    ) -> DataFrame:
        """Drop the daily logs last written more than `days_to_keep` days ago, and return one report row per day.

        The partitions are dropped atomically. Their files are then listed in `Table.unused_folders`.
        """
        table = self.log
        stats_df = (
            table.read()
            .groupBy("log_day")
            .agg(
                F.count("*").alias("entries"),
                F.max("saved_at").alias("last_written_at"),
                (
                    F.max("saved_at") < instant(run_time - timedelta(days=days_to_keep))
                ).alias("expired"),
            )
        )
        daily_stats = [row.asDict() for row in stats_df.collect()]
        expired_days = sorted(
            str(stats["log_day"]) for stats in daily_stats if stats["expired"]
        )
        if expired_days:
            table.publish(None, drop=expired_days)
        log.info(
            "dropped %d daily logs: %s", len(expired_days), ", ".join(expired_days)
        )
        remaining_df = (
            table.read().groupBy("log_day").agg(F.count("*").alias("entries_left"))
        )
        before_df = create_local_df(self.warehouse.spark, daily_stats, stats_df.schema)
        return before_df.join(remaining_df, "log_day", "left").fillna(
            0, ["entries_left"]
        )


def _to_archive_documents(enriched_df: DataFrame) -> DataFrame:
    """Build archive documents: results with their statistics and metadata on when and how they were saved."""
    static_metadata = {
        "saved_by": "reelhouse",
        "version": __version__,
        "data_type": "channel_videos",
        "file_format": "json",
        "encoding": "utf-8",
    }
    metadata = F.struct(
        "saved_at",
        *[F.lit(value).alias(name) for name, value in static_metadata.items()],
    )
    return enriched_df.drop("slug", "used_fallback", "readable").withColumn(
        "metadata", metadata
    )
