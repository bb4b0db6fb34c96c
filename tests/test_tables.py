"""Test that tables commit atomically, retain earlier versions and never modify external files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelhouse.errors import IntegrityError, ReelhouseError, WriteConflictError
from reelhouse.plans.loads import publish_upsert
from reelhouse.scratch import materialize, scratch_root, scratch_scope
from reelhouse.session import run_in_parallel, create_local_df
from reelhouse.sources.tables import MAIN_PART, PATCHES_PART, KeyedTable
from reelhouse.sources.warehouse import Warehouse
from tests.helpers import sorted_column_values, march_datetime, distinct_tuples


def pairs(spark, *rows):
    return create_local_df(
        spark, [{"key": key, "n": n} for key, n in rows], "key string, n int"
    )


def events(spark, *rows):
    return create_local_df(
        spark,
        [{"at": march_datetime(day, 5), "n": n} for day, n in rows],
        "at timestamp_ntz, n int",
    )


def test_draft_is_not_visible_until_published(spark, warehouse):
    table = warehouse.table("t")
    table.overwrite(pairs(spark, ("a", 1)), notes={"first": 1})
    draft = table.draft(pairs(spark, ("a", 2)))
    assert sorted_column_values(warehouse.table("t").read(), "n") == [1]
    table.publish(draft, drop=table.parts, notes={"second": 2})
    assert sorted_column_values(warehouse.table("t").read(), "n") == [2]
    assert sorted_column_values(warehouse.table("t", version=1).read(), "n") == [1]
    assert warehouse.table("t").notes == {"first": 1, "second": 2}
    assert len(table.unused_folders()) == 1 and not table.unused_folders(
        keep_versions=2
    )


def test_stale_writer_raises_write_conflict(spark, warehouse):
    stale_writer = warehouse.table("t")
    first_writer = warehouse.table("t")
    first_writer.append(pairs(spark, ("a", 1)))
    with pytest.raises(WriteConflictError):
        stale_writer.append(pairs(spark, ("b", 2)))
    assert sorted_column_values(warehouse.table("t").read(), "n") == [1]


def test_table_resolves_latest_version(warehouse):
    for version in range(1, 12):
        warehouse.table("t").publish(None)
        assert warehouse.table("t").version == version


def test_paths_support_special_characters(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "our data, 100%")).daily("t", "at")
    table.append(events(spark, (1, 1)))
    assert sorted_column_values(table.read(), "n") == [1]


def test_patches_override_rows_by_key_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(KeyedTable, "max_patches", 2)
    table = warehouse.keyed("t", ["key"])
    table.overwrite(pairs(spark, ("a", 1), (None, 1), ("b", 1), ("b", 2)))
    table.patch(pairs(spark, (None, 2), ("c", 2)))
    table.patch(pairs(spark, ("b", 3), ("c", 3)))
    assert sorted(table.parts) == [MAIN_PART, PATCHES_PART]
    assert distinct_tuples(table.read(), "key", "n") == {
        ("a", 1),
        (None, 2),
        ("b", 3),
        ("c", 3),
    }
    table.patch(pairs(spark, ("a", 4)))
    assert list(table.parts) == [MAIN_PART] and sorted_column_values(
        table.read(), "n"
    ) == [2, 3, 3, 4]


def test_small_patches_are_merged_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "max_patches", 2)
    table = warehouse.keyed("t", ["key"])
    table.overwrite(pairs(spark, *[(str(key), 0) for key in range(100)]))
    main_folders = table.parts[MAIN_PART]
    for key, n in (("1", 1), (None, 2), ("1", 3)):
        table.patch(pairs(spark, (key, n)))
    assert (
        table.parts[MAIN_PART] == main_folders and len(table.parts[PATCHES_PART]) == 1
    )
    assert table.read().count() == 101 and distinct_tuples(
        table.read().where("n > 0"), "key", "n"
    ) == {("1", 3), (None, 2)}


def test_daily_table_reads_and_writes_only_relevant_partitions(spark, warehouse):
    table = warehouse.daily("t", "at")
    table.append(events(spark, (1, 1), (2, 2)))
    first_day_folders = table.parts["2025-03-01"]
    table.append_new(events(spark, (2, 2), (2, 3), (3, 4)), ["n"])
    table.merge(events(spark, (2, 9)), lambda df: df.where("n > 2"))
    assert (
        sorted_column_values(table.read(), "n") == [1, 3, 4, 9]
        and table.parts["2025-03-01"] == first_day_folders
    )
    assert all(
        "2025-03-02" in file for file in table.read_days(date(2025, 3, 2)).inputFiles()
    )


def test_registered_external_files_are_not_modified(warehouse, odd_dir):
    source_path = Path(odd_dir, "core_videos.parquet")
    original_bytes = source_path.read_bytes()
    core_table = warehouse.adopt(odd_dir).core
    core_table.overwrite(core_table.read().limit(1))
    assert (
        source_path.read_bytes() == original_bytes and not core_table.unused_folders()
    )
    with pytest.raises(WriteConflictError):
        warehouse.adopt(odd_dir)
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").adopt(f"{odd_dir}/absent")


def test_upsert_with_duplicate_id_is_not_published(spark, warehouse):
    duplicates_df = create_local_df(
        spark,
        [{"video_id": None, "action": "inserted"}] * 2,
        "video_id string, action string",
    )
    with pytest.raises(IntegrityError):
        publish_upsert(warehouse.core, duplicates_df)
    assert warehouse.core.version == 0


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    def make_fake_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ReelhouseError, match="spark.checkpoint.dir"):
        scratch_root(make_fake_cluster_session({}))
    assert all(
        scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    files_before = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, lambda: get_input_paths(materialize(spark.range(3)))
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    files_after = get_input_paths(materialize(spark.range(3)))
    assert not any(file.exists() for file in scoped_files) and all(
        file.exists() for file in files_before + files_after
    )


def test_parallel_steps_all_finish_before_error_is_raised(spark):
    completed_results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(5).count()),
        )
    assert completed_results == [5]
