"""The warehouse: staging, core, history and report tables under one root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import instant
from reelhouse.operators.keyed import union_by_name
from reelhouse.operators.upsert import VIDEO_KEY, with_video_key
from reelhouse.schemas import STORED_TABLES, TABLE_SCHEMAS
from reelhouse.scratch import new_scratch_path
from reelhouse.session import on_cluster, shuffle_partitions, create_local_df
from reelhouse.sources.buckets import read_bucketed, write_bucketed
from reelhouse.sources.files import Folder
from reelhouse.sources.inputs import input_path
from reelhouse.sources.tables import (
    MAIN_PART,
    DailyTable,
    StagedWrite,
    KeyedTable,
    CommitMetadata,
    Table,
)

CLOSED_PART = "closed"

_BUCKETS_SUFFIX = "-video-buckets-"
_PART_SUFFIX = "/part=([^/]+)$"
_VERIFIED_VERSION_KEY = "version_with_unique_ids"

# The loads that opened and closed a version, and its source service result. Null in rows from external files.
_LINEAGE_COLUMN_TYPES = {
    "opened_by_load": "bigint",
    "closed_by_load": "bigint",
    "result_id": "bigint",
    "list_pos": "int",
}
_HISTORY_SCHEMA = ", ".join(
    [TABLE_SCHEMAS["video_history"], *map(" ".join, _LINEAGE_COLUMN_TYPES.items())]
)


class VideoTable(KeyedTable):
    """A staging or core table with one row per video.

    If `bucketed` is set, upserts write one bucket per shuffle partition, so the next upsert can join the table without
    shuffling it. The bucket count is encoded in the folder name, so readers need no configuration.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucketed: bool = False
    ):
        super().__init__(spark, path, ["video_id"], schema)
        self._bucketed = bucketed

    @property
    def ids_verified(self) -> bool:
        """Whether this table version passed a `video_id` uniqueness check before it was committed."""
        return self.notes.get(_VERIFIED_VERSION_KEY) == self.version

    def publish_verified(
        self, staged: StagedWrite, notes: CommitMetadata | None = None
    ) -> None:
        """Overwrite the table with a staged write that has already passed a `video_id` uniqueness check."""
        self.publish(
            staged,
            drop=self.parts,
            notes={**(notes or {}), _VERIFIED_VERSION_KEY: self.version + 1},
        )

    def read_for_upsert(self) -> DataFrame:
        """Read all rows, including the bucket key if the stored data is bucketed."""
        if num_buckets := self._stored_buckets():
            (folder,) = self.parts[MAIN_PART]
            schema = with_video_key(self.read()).schema
            return read_bucketed(
                self.spark, self.locate(folder), schema, VIDEO_KEY, num_buckets
            )
        return self.read()

    def draft_upserted(self, merged_df: DataFrame) -> StagedWrite:
        """Stage a full rewrite of the table from the result of a join with `read_for_upsert`."""
        if not self._bucketed:
            return self.draft(merged_df)
        num_buckets = shuffle_partitions(self.spark)
        keyed_df = with_video_key(merged_df)
        folder = f"{self._new_folder()}{_BUCKETS_SUFFIX}{num_buckets}"
        if num_buckets != self._stored_buckets():
            keyed_df = keyed_df.repartition(num_buckets, VIDEO_KEY)
        write_bucketed(keyed_df, self.locate(folder), VIDEO_KEY, num_buckets)
        return StagedWrite({MAIN_PART: folder}, merged_df.schema)

    def _stored_buckets(self) -> int | None:
        """Return the bucket count if all rows are in a single bucketed folder, otherwise None."""
        folders = [
            folder for part_folders in self.parts.values() for folder in part_folders
        ]
        if len(folders) == 1 and _BUCKETS_SUFFIX in folders[0]:
            return int(folders[0].rpartition(_BUCKETS_SUFFIX)[2])
        return None


class HistoryTable(KeyedTable):
    """The SCD Type 2 history table.

    Closed versions are immutable, so they are appended to a separate partition that loads never read. Only open
    versions are upserted by key.
    """

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, ["video_id"], _HISTORY_SCHEMA, **options)

    @property
    def next_load(self) -> int:
        """The ID that the next load records on the versions it opens and closes."""
        return self.version + 1

    def read(self) -> DataFrame:
        """Read all versions, open and closed."""
        return (
            self.read_parts([CLOSED_PART])
            .where("valid_to IS NOT NULL")
            .unionByName(self.read_open())
        )

    def read_open(self) -> DataFrame:
        """Read the open versions."""
        return self._current_rows()

    def adopt(self, path: str, parts: Sequence[str] = (MAIN_PART, CLOSED_PART)) -> None:
        """Register external files as both partitions. They mix open and closed versions, so each read filters them."""
        super().adopt(path, parts)

    def draft_versions(
        self, versions_df: DataFrame, open_part: str = MAIN_PART
    ) -> StagedWrite:
        """Stage open and closed versions in separate partitions."""
        return self.draft(
            versions_df, F.when(F.isnull("valid_to"), open_part).otherwise(CLOSED_PART)
        )

    def _current_rows(self) -> DataFrame:
        return super()._current_rows().where("valid_to IS NULL")


@dataclass(frozen=True)
class Warehouse:
    """Opens tables by name at their latest version.

    `locations` overrides the paths of tables stored outside the root. `bucketed` enables bucketed upserts for staging
    and core, which helps once shuffling them costs more than writing them. By default, it is enabled only on a cluster.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    bucketed: bool | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.locations.get(name) or f"{self.root}/{name}"

    @property
    def staging(self) -> VideoTable:
        """The staging table, with one raw row per video."""
        return self._videos("staging_videos")

    @property
    def core(self) -> VideoTable:
        """The core table, with one typed row per video."""
        return self._videos("core_videos")

    def _videos(self, name: str) -> VideoTable:
        bucketed = on_cluster(self.spark) if self.bucketed is None else self.bucketed
        return VideoTable(self.spark, self.path(name), TABLE_SCHEMAS[name], bucketed)

    @property
    def history(self) -> HistoryTable:
        """The history table, with one row per video version."""
        return HistoryTable(self.spark, self.path("video_history"))

    def table(self, name: str, **options) -> Table:
        """Open a plain table, such as a report or a set of rejected rows."""
        return Table(self.spark, self.path(name), **options)

    def keyed(
        self, name: str, keys: Sequence[str], schema: str | None = None, **options
    ) -> KeyedTable:
        """Open a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), keys, schema, **options)

    def daily(self, name: str, time_col: str, **options) -> DailyTable:
        """Open a table partitioned by the UTC date of `time_col`."""
        return DailyTable(self.spark, self.path(name), time_col, **options)

    def stored(self, name: str) -> Table:
        """Open the staging, core or history table by name."""
        return getattr(
            self, dict(zip(STORED_TABLES, ("staging", "core", "history")))[name]
        )

    def read_stored(self) -> dict[str, DataFrame]:
        """Read staging, core and history into a dict keyed by table name, excluding internal lineage columns."""
        return {
            name: self.stored(name).read().drop(*_LINEAGE_COLUMN_TYPES)
            for name in STORED_TABLES
        }

    def table_names(self, prefix: str = "") -> list[str]:
        """List all tables with at least one commit, including those stored outside the root."""
        names = (
            []
            if prefix
            else [name for name in self.locations if self.table(name).version]
        )
        for name in (
            prefix + folder
            for folder in Folder(self.spark, f"{self.root}/{prefix}").subfolders()
        ):
            if name not in self.locations:
                names += (
                    [name] if self.table(name).version else self.table_names(f"{name}/")
                )
        return sorted(names)

    def reclaimable(self, keep_versions: int = 1) -> DataFrame:
        """Report the data folders that no retained table version references, with their sizes. Nothing is deleted.

        Call this only while no job is writing, or its uncommitted write will be listed too. External files are never
        listed. Only data files are counted, not marker or checksum files.
        """
        tables = {name: self.table(name) for name in self.table_names()}
        files_df = union_by_name(
            create_local_df(
                self.spark, [], "table_name string, folder string, length bigint"
            ),
            *(
                table.data_files().withColumn("table_name", F.lit(name))
                for name, table in tables.items()
            ),
        )
        referenced_folders = [
            {"folder": table.locate(folder)}
            for table in tables.values()
            for folder in table.used_folders(max(keep_versions, 1))
        ]
        # Also retain the parent folder of a referenced partition, even if a failed task left orphan files in it.
        referenced_df = create_local_df(
            self.spark, referenced_folders, "folder string"
        ).select(
            F.explode(
                F.array("folder", F.regexp_replace("folder", _PART_SUFFIX, ""))
            ).alias("folder")
        )
        unused_df = (
            files_df.join(referenced_df, "folder", "left_anti")
            .groupBy("table_name", "folder")
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )
        part = F.nullif(F.regexp_extract("folder", _PART_SUFFIX, 1), F.lit(""))
        return unused_df.where("bytes > 0").select(
            "table_name", part.alias("part"), "folder", "files", "bytes"
        )

    def adopt(self, data_dir: str, *table_names: str) -> Warehouse:
        """Initialize the given tables (by default staging, core and history) from the files in `data_dir`."""
        for name in table_names or STORED_TABLES:
            self.stored(name).adopt(input_path(data_dir, name))
        return self

    def record(
        self, name: str, run_time: datetime, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Write a run's output to a report table with a `run_time` column. A rerun overwrites its own rows."""
        timestamped_df = df.withColumn("run_time", instant(run_time))
        return (
            self.table(name)
            .put(run_id or run_time.isoformat(), timestamped_df)
            .drop("run_time")
        )

    def raise_alerts(
        self,
        job: str,
        run_time: datetime,
        alerts_df: DataFrame,
        run_id: str | None = None,
    ) -> None:
        """Record a run's alerts from a DataFrame with `stage`, `subject` and `detail` columns."""
        job_alerts_df = alerts_df.select(
            F.lit(job).alias("job"), "stage", "subject", "detail"
        )
        self.record(
            "alerts", run_time, job_alerts_df, f"{job} {run_id or run_time.isoformat()}"
        )

    def raise_alert(
        self,
        job: str,
        run_time: datetime,
        stage: str,
        subject: str,
        detail: str,
        run_id: str | None = None,
    ) -> None:
        """Record a single alert as the run's only alert."""
        alert = {"stage": stage, "subject": subject, "detail": detail}
        alert_df = create_local_df(
            self.spark, [alert], "stage string, subject string, detail string"
        )
        self.raise_alerts(job, run_time, alert_df, run_id)
