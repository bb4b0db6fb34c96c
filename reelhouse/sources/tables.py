"""File-based tables with atomic commits.

Spark writes every change to a new folder. A small numbered commit file then lists the folders that make up the
table, grouped into named logical partitions ("parts"), along with the job's commit metadata ("notes"). Readers use
the latest commit, so partial writes are never visible, earlier versions stay readable, and a job's completion
marker is always consistent with its data. Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.errors import EmptyInputError, WriteConflictError
from reelhouse.functions.timestamps import utc_day
from reelhouse.operators.keyed import (
    null_safe_join,
    semi_join,
    union_by_name,
    anti_join,
)
from reelhouse.schemas import CSV_OPTIONS, JSON_OPTIONS
from reelhouse.session import create_local_df
from reelhouse.sources.files import Folder

MAIN_PART = "main"
PATCHES_PART = "patches"

# Spark's file listing skips the _temporary folders of incomplete writes unless they are named explicitly.
_DATA_FOLDERS_GLOB = "{data,data/*/_temporary,data/*/_temporary/*/_temporary}"

CommitMetadata = dict[str, Any]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed, with one folder per partition."""

    folders: dict[str, str]
    schema: StructType


class Table:
    """A snapshot of a table at the time it was opened, or at an earlier `version`.

    If no `schema` is declared, the schema of the latest write is used. Each table supports one writer at a time.
    `compression` applies only to new files; existing files stay readable regardless of their codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        file_format: str = "parquet",
        compression: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._declared_schema = schema
        self._format = file_format
        self._options = {"json": JSON_OPTIONS, "csv": CSV_OPTIONS}.get(file_format, {})
        if compression:
            self._options = {**self._options, "compression": compression}
        self.version = self._last_version() if version is None else version
        self._state = self._state_at(self.version)

    @property
    def parts(self) -> dict[str, list[str]]:
        """The data folders of each partition, oldest first."""
        return self._state["parts"]

    @property
    def notes(self) -> CommitMetadata:
        """The accumulated commit metadata. Each entry persists until a later commit overwrites its key."""
        return self._state["notes"]

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_parts(self.parts)

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._load(
            [folder for part in parts for folder in self.parts.get(part, [])]
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the rows added after the given version."""
        previous_folders = set(_list_data_folders(self._state_at(version)))
        return self._load(
            [
                folder
                for folder in _list_data_folders(self._state)
                if folder not in previous_folders
            ]
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write, including every column that was written."""
        return self._load(list(staged.folders.values()), staged.schema)

    def draft(
        self,
        df: DataFrame,
        part: str | Column = MAIN_PART,
        sort_by: Sequence[str] = (),
        gather: bool = False,
    ) -> StagedWrite:
        """Stage rows without committing them, either in one named partition or partitioned by a column expression.

        `gather` rebalances the data first, which is worth the shuffle when there are many partitions: a small one is
        written as a single file, while a large one is still split across tasks.
        """
        folder = self._new_folder()
        target_path = self.locate(folder)
        if isinstance(part, str):
            df.write.save(target_path, self._format, **self._options)
            return StagedWrite({part: folder}, df.schema)
        partitioned_df = df.withColumn("part", part)
        if gather:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        if sort_by:
            partitioned_df = partitioned_df.sortWithinPartitions("part", *sort_by)
        partitioned_df.write.save(
            target_path, self._format, partitionBy="part", **self._options
        )
        return StagedWrite(self._part_folders(folder), df.schema)

    def publish(
        self,
        staged: StagedWrite | None,
        drop: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically remove the partitions in `drop`, add the staged write, and record the commit metadata."""
        dropped_parts = set(drop)
        parts = {
            part: list(folders)
            for part, folders in self.parts.items()
            if part not in dropped_parts
        }
        for part, folder in (staged.folders if staged else {}).items():
            parts.setdefault(part, []).append(folder)
        schema = staged.schema.jsonValue() if staged else self._state["schema"]
        state = {
            "parts": parts,
            "notes": {**self.notes, **(notes or {})},
            "schema": schema,
        }
        if not self._folder.create(_commit_path(self.version + 1), json.dumps(state)):
            raise WriteConflictError(
                f"{self.path} has changed since version {self.version}"
            )
        self.version, self._state = self.version + 1, state

    def adopt(self, path: str, parts: Sequence[str] = (MAIN_PART,)) -> None:
        """Register external files as the contents of a new table. The files are never copied or modified."""
        if self.version:
            raise WriteConflictError(f"{self.path} exists already")
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(source.path)
        self.publish(StagedWrite(dict.fromkeys(parts, source.path), self._schema()))

    def overwrite(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Replace all rows."""
        self.publish(self.draft(df), drop=self.parts, notes=notes)

    def append(self, df: DataFrame) -> None:
        """Append rows."""
        self.publish(self.draft(df))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        self.append(anti_join(df, self.read(), keys) if self.parts else df)

    def put(self, part: str, df: DataFrame) -> DataFrame:
        """Overwrite one partition, such as the output of a single run, and return the written rows."""
        staged = self.draft(df, part)
        self.publish(staged, drop=[part])
        return self.read_draft(staged)

    def data_files(self) -> DataFrame:
        """List the `folder` and `length` of each data file the table owns, committed or not, without opening it."""
        if not self._folder.exists("data"):
            return create_local_df(self.spark, [], "folder string, length bigint")
        files_df = self.spark.read.load(
            f"{self.path}/{_DATA_FOLDERS_GLOB}", "binaryFile", recursiveFileLookup=True
        )
        folder = F.regexp_extract(
            F.substr("path", F.lit(len(self.path) + 1)), "^/data/[^/]+(/part=[^/]+)?", 0
        )
        return files_df.select(
            F.concat(F.lit(self.path), folder).alias("folder"), "length"
        )

    def used_folders(self, keep_versions: int = 1) -> set[str]:
        """Return the folders referenced by the latest `keep_versions` versions, named as in `parts`."""
        versions = range(max(self.version - keep_versions, 0) + 1, self.version + 1)
        return {
            folder
            for version in versions
            for folder in _list_data_folders(self._state_at(version))
        }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the table's own folders that no retained version references, for cleanup by storage lifecycle rules.

        They contain replaced or expired rows and uncommitted writes. Call this only while no job is writing.
        """
        referenced = self.used_folders(keep_versions)
        unused = []
        for name in self._folder.names("data") if self._folder.exists("data") else []:
            write_dir = f"data/{name}"
            unused += [
                folder
                for folder in self._part_folders(write_dir).values() or [write_dir]
                if folder not in referenced
            ]
        return [self.locate(folder) for folder in unused]

    def locate(self, folder: str) -> str:
        """Resolve a folder in `parts` to its full path. External folders are already stored as full paths."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    @staticmethod
    def _new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"

    def _part_folders(self, folder: str) -> dict[str, str]:
        names = [
            name for name in self._folder.names(folder) if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _schema(self) -> StructType:
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        if self._state["schema"] is None:
            raise EmptyInputError(f"nothing has been written to {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _load(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._declared_schema or self._schema()
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            [*map(self.locate, folders)], self._format, schema, **self._options
        )

    def _state_at(self, version: int) -> dict:
        if version == 0:
            return {"parts": {}, "notes": {}, "schema": None}
        return json.loads(self._folder.read_text(_commit_path(version)))

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _list_data_folders(state: dict) -> list[str]:
    return [folder for folders in state["parts"].values() for folder in folders]


class KeyedTable(Table):
    """A merge-on-read table that stores upserts as patches, so small batches don't require a full rewrite."""

    max_patches = 8
    # Minimum ratio of patch rows to main partition rows that justifies rewriting the main partition.
    rewrite_share = 0.1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._keys = keys

    def read(self) -> DataFrame:
        """Read all rows with patches applied."""
        return self._current_rows()

    def read_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys present in a batch."""
        return semi_join(
            self._current_rows(), batch_df.select(*self._keys).distinct(), self._keys
        )

    def patch(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Upsert rows by key."""
        self.publish_patch(self.draft(df, PATCHES_PART), notes)

    def publish_patch(
        self, staged: StagedWrite, notes: CommitMetadata | None = None
    ) -> None:
        """Commit a staged patch, then compact the patches if there are more than `max_patches`."""
        self.publish(staged, notes=notes)
        if len(self.parts.get(PATCHES_PART, [])) <= self.max_patches:
            return
        if (
            self.read_parts([PATCHES_PART]).count()
            < self.rewrite_share * self.read_parts([MAIN_PART]).count()
        ):
            self.publish(
                self.draft(self._patched_rows(), PATCHES_PART), drop=[PATCHES_PART]
            )
        else:
            self.publish(
                self.draft(self._current_rows()), drop=[MAIN_PART, PATCHES_PART]
            )

    def _current_rows(self) -> DataFrame:
        """Merge the main partition with the patches, which take precedence for matching keys."""
        if PATCHES_PART not in self.parts:
            return self.read_parts([MAIN_PART])
        if MAIN_PART not in self.parts:
            return self._patched_rows()
        unpatched_df = anti_join(
            self.read_parts([MAIN_PART]), self.read_parts([PATCHES_PART]), self._keys
        )
        return unpatched_df.unionByName(self._patched_rows())

    def _patched_rows(self) -> DataFrame:
        """Return each key's rows from the latest patch containing that key."""
        *earlier_dfs, latest_df = [
            self._load([folder]) for folder in self.parts[PATCHES_PART]
        ]
        if not earlier_dfs:
            return latest_df
        indexed_dfs = [
            df.withColumn("_patch", F.lit(index))
            for index, df in enumerate([*earlier_dfs, latest_df])
        ]
        max_patch_df = (
            union_by_name(*indexed_dfs)
            .groupBy(*self._keys)
            .agg(F.max("_patch").alias("_patch"))
        )
        retained_df = null_safe_join(
            union_by_name(*indexed_dfs[:-1]), max_patch_df, [*self._keys, "_patch"]
        )
        return retained_df.drop("_patch").unionByName(latest_df)


class DailyTable(Table):
    """A table partitioned by the UTC date of a column. Updates read and write only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        schema: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._day = utc_day(time)
        self._sort_by = sort_by

    def read_days(self, start: date, end: date | None = None) -> DataFrame:
        """Read a single day, or the inclusive date range from `start` to `end`."""
        return self.read_parts(
            day for day in self.parts if str(start) <= day <= str(end or start)
        )

    def stored_days_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions whose dates appear in `df`."""
        if not self.parts:
            return []
        day = self._day.cast("string")
        return [
            row[0]
            for row in df.where(day.isin(list(self.parts)))
            .select(day)
            .distinct()
            .collect()
        ]

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows to their date partitions."""
        self.publish(self.draft_days(df), notes=notes)

    def new_rows(
        self, df: DataFrame, keys: Sequence[str], timestamps_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not already in the affected date partitions.

        If `df` is expensive to compute, pass a cheaper `timestamps_df` with all its timestamps for partition pruning.
        """
        days = self.stored_days_of(df if timestamps_df is None else timestamps_df)
        return anti_join(df, self.read_parts(days), keys) if days else df

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the affected date partitions."""
        self.append(self.new_rows(df, keys))

    def replace_days(self, df: DataFrame) -> list[str]:
        """Overwrite the date partitions present in `df` and return their dates."""
        staged = self.draft_days(df)
        self.publish(staged, drop=staged.folders)
        return list(staged.folders)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Overwrite the affected date partitions with `merge_fn` applied to the union of existing and new rows."""
        days = self.stored_days_of(df)
        return self.replace_days(
            merge_fn(self.read_parts(days).unionByName(df) if days else df)
        )

    def draft_days(self, df: DataFrame, gather: bool = True) -> StagedWrite:
        """Stage rows by date without committing. `gather` is unnecessary if `df` is already partitioned by time."""
        return self.draft(df, self._day, self._sort_by, gather)
