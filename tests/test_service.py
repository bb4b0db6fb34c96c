"""Tests for the archive and service tables across multiple batches, reruns and failures."""

from datetime import date, datetime

import pytest

from reelhouse.operators import paging
from reelhouse.plans import service
from reelhouse.plans.archive import Archive
from reelhouse.plans.refresh import refresh
from reelhouse.sources.inputs import read_fetches, read_input
from reelhouse.sources.tables import KeyedTable, Table
from reelhouse.sources.warehouse import CLOSED_PART, Warehouse
from tests.brute_force import archive as expected
from tests.brute_force import requests
from tests.helpers import (
    assert_same_rows,
    sorted_column_values,
    to_dicts,
    fail_next_commit,
    make_input_df,
    march_datetime,
    read_tables,
    stage,
    distinct_tuples,
    video,
)


def make_extractions_df(spark, *extractions):
    rows = [
        {
            "result_id": result_id,
            "channel_handle": handle,
            "saved_at": saved_at,
            "videos": [video("a", result_id)],
        }
        for result_id, handle, saved_at in extractions
    ]
    return make_input_df(spark, "service_extractions", *rows)


def test_archive_matches_single_run_after_overlapping_batches_and_failure(
    spark, warehouse, odd_dir, monkeypatch
):
    extractions_df = read_input(spark, odd_dir, "service_extractions")
    tables = read_tables(odd_dir)
    archive = Archive(warehouse)
    archive.save(extractions_df.where("saved_at < TIMESTAMP_NTZ'2025-03-13 06:00:00'"))
    fail_next_commit(monkeypatch, "archive/index")
    with pytest.raises(OSError):
        archive.save(extractions_df)
    archive.save(extractions_df)
    assert_same_rows(archive.inventory(), expected.archive_extractions(tables))
    expected_manifests = list(expected.channel_manifest(tables))
    assert_same_rows(
        archive.manifests.read().select(*expected_manifests[0]), expected_manifests
    )
    handles_df = read_input(spark, odd_dir, "fetch_requests").selectExpr(
        "channel_handle AS asked_handle"
    )
    assert_same_rows(
        archive.look_up(handles_df), expected.channel_manifest_lookup(tables)
    )
    assert_same_rows(
        archive.log.read().drop("files_saved"), expected.extraction_log(tables)
    )


def test_document_lookup_by_channel_and_day(spark, warehouse):
    archive = Archive(warehouse)
    archive.save(
        make_extractions_df(
            spark,
            (1, "Café", march_datetime(1)),
            (2, "Café", march_datetime(2, 1)),
            (3, "Other", march_datetime(2, 2)),
        )
    )
    archive.save(
        make_extractions_df(
            spark, (4, "CAFÉ", march_datetime(2, 3)), (5, "Other", march_datetime(2, 0))
        )
    )
    assert sorted_column_values(archive.channel_files("cAfÉ"), "result_id") == [1, 2, 4]
    assert sorted_column_values(archive.daily_files(date(2025, 3, 2)), "result_id") == [
        3,
        4,
    ]
    assert distinct_tuples(
        archive.channel_listing("CAFÉ"), "result_id", "newest_rank"
    ) == {(4, 1), (2, 2), (1, 3)}
    assert distinct_tuples(
        archive.daily_listing(date(2025, 3, 2)), "result_id", "replaced"
    ) == {(3, 1), (4, 1)}
    assert sorted_column_values(archive.manifest("café"), "total_extractions") == [3]
    assert distinct_tuples(archive.log.read(), "result_id", "entry_no") == {
        (1, 1),
        (2, 1),
        (3, 2),
        (5, 3),
        (4, 4),
    }

    (document,) = to_dicts(archive.daily_files(date(2025, 3, 1)))
    assert (
        document["statistics"]["total_views"] == 1
        and document["videos"][0]["title"] == "Plain"
    )
    assert (document["metadata"]["saved_at"], document["metadata"]["encoding"]) == (
        march_datetime(1),
        "utf-8",
    )
    assert sorted_column_values(
        archive.log.read_days(date(2025, 3, 1)), "files_saved"
    ) == [
        {
            "channel_file": "channels/café/café_20250301_000000_data.json",
            "daily_file": "daily_extractions/extraction_20250301_café.json",
            "manifest_file": "metadata/café_metadata.json",
        }
    ]


def test_retention_drops_whole_daily_partitions_from_log_only(spark, warehouse):
    archive = Archive(warehouse, ["logs", "daily_extractions"])
    now = datetime(2025, 3, 4, 12)
    archive.save(
        make_extractions_df(
            spark,
            (1, "a", march_datetime(1)),
            (2, "a", march_datetime(2, 1)),
            (3, "a", march_datetime(2, 12)),
        )
    )
    assert distinct_tuples(
        archive.expire_logs(now, days_to_keep=2), "expired", "entries_left"
    ) == {(True, 0), (False, 2)}
    assert sorted_column_values(
        archive.expire_logs(now, days_to_keep=2), "expired"
    ) == [False]
    assert sorted_column_values(archive.log.read(), "result_id") == [
        2,
        3,
    ] and sorted_column_values(archive.daily_files(), "result_id") == [1, 3]
    assert [folder.rsplit("=")[-1] for folder in archive.log.unused_folders()] == [
        "2025-03-01"
    ]


def test_reclaimable_folders_are_not_referenced_by_any_table(spark, warehouse):
    archive = Archive(warehouse)
    archive.save(
        make_extractions_df(
            spark, (1, "a", march_datetime(1)), (2, "a", march_datetime(3))
        )
    )
    assert warehouse.reclaimable().isEmpty()
    archive.save(make_extractions_df(spark, (3, "a", march_datetime(3, 1))))
    archive.expire_logs(march_datetime(4), days_to_keep=2)
    reclaimable_rows = to_dicts(warehouse.reclaimable())
    assert distinct_tuples(reclaimable_rows, "table_name", "part") == {
        ("archive/logs", "2025-03-01"),
        ("archive/daily_extractions", "2025-03-03"),
    }
    active_files = [
        *archive.log.read().inputFiles(),
        *archive.daily_files().inputFiles(),
    ]
    assert all(
        row["bytes"]
        and not any(row["folder"].partition(":")[2] in file for file in active_files)
        for row in reclaimable_rows
    )
    assert warehouse.reclaimable(keep_versions=3).isEmpty()


def test_reclaimable_size_scan_includes_uncommitted_files(spark, warehouse, tmp_path):
    assert warehouse.reclaimable().isEmpty()
    table = warehouse.table("café numbers")
    root = tmp_path / "warehouse" / "café numbers"
    table.overwrite(spark.range(9, numPartitions=3))
    (replaced_folder,) = table.parts["main"]
    df = spark.range(2)
    table.publish(table.draft(df, df["id"]), drop=table.parts)
    (dropped_folder,), (active_folder,) = table.parts["0"], table.parts["1"]
    table.publish(None, drop=["0"])
    # Simulate temporary files left by failed tasks. The last one is written next to an active partition.
    uncommitted_files = [
        "data/dead/_temporary/0/task_0/a",
        "data/dead/_temporary/0/_temporary/attempt_1/part=0/b",
    ]
    for relative_path in [
        *uncommitted_files,
        active_folder.replace("part=1", "_temporary/0/task_2/c"),
    ]:
        (root / relative_path).parent.mkdir(parents=True)
        (root / relative_path).write_text("rows")

    expected_folders = {(None, table.locate("data/dead"), 2, 8)}
    for partition, folder in [(None, replaced_folder), ("0", dropped_folder)]:
        sizes = [file.stat().st_size for file in (root / folder).glob("part-*")]
        expected_folders.add((partition, table.locate(folder), len(sizes), sum(sizes)))
    report_df = warehouse.reclaimable()
    assert report_df.inputFiles()
    assert (
        distinct_tuples(report_df, "part", "folder", "files", "bytes")
        == expected_folders
    )


@pytest.mark.parametrize(
    "failing_table", ["raw_extractions", "core_videos", "video_history"]
)
def test_store_results_is_idempotent_after_failed_commit(
    spark, warehouse, odd_dir, monkeypatch, failing_table
):
    extractions_df = read_input(spark, odd_dir, "service_extractions")
    tables = read_tables(odd_dir)
    service.store_results(
        warehouse.adopt(odd_dir),
        extractions_df.where("saved_at < TIMESTAMP_NTZ'2025-03-13 06:00:00'"),
    )
    fail_next_commit(monkeypatch, failing_table)
    with pytest.raises(OSError):
        service.store_results(
            warehouse,
            extractions_df.where("saved_at < TIMESTAMP_NTZ'2025-04-01 00:00:00'"),
        )
    assert_same_rows(
        service.store_results(warehouse, extractions_df),
        requests.store_service_extractions(tables),
    )

    expected_store, expected_results = requests.store_results(tables)
    assert service.raw_extractions(warehouse).read().count() == len(expected_results)
    assert warehouse.history.read().count() == len(expected_store.versions())
    columns = ("video_id", "view_count", "updated_at")
    assert distinct_tuples(warehouse.core.read(), *columns) == distinct_tuples(
        expected_store.core.values(), *columns
    )


def test_archive_failure_does_not_block_table_writes(
    spark, warehouse, odd_dir, monkeypatch
):
    tables = read_tables(odd_dir)
    calls_df = read_input(spark, odd_dir, "api_calls")
    fail_next_commit(monkeypatch, "archive/channels")
    outcomes_df = service.serve_requests(
        warehouse.adopt(odd_dir), *read_fetches(spark, odd_dir), calls_df
    )

    expected_responses = list(requests.service_channel_requests(tables))
    assert_same_rows(
        outcomes_df,
        [{**response, "archived": False} for response in expected_responses],
    )
    save_disabled_ids = {
        request["request_id"]
        for request in tables["fetch_requests"]
        if request["save_to_store"] is False
    }
    successful_ids = {
        response["request_id"]
        for response in expected_responses
        if response["http_status"] == 200
    }
    raw_df = service.raw_extractions(warehouse).read()
    assert distinct_tuples(raw_df, "result_id", "data_source") == {
        (result_id, "service") for result_id in successful_ids - save_disabled_ids
    }


@pytest.mark.parametrize("max_pages", [paging.MAX_PAGES_IN_ROW, 2])
def test_chunked_and_unchunked_results_store_same_data(
    spark, tmp_path, odd_dir, monkeypatch, max_pages
):
    inputs = [*read_fetches(spark, odd_dir), read_input(spark, odd_dir, "api_calls")]
    unchunked_warehouse, chunked_warehouse = (
        Warehouse(spark, str(tmp_path / name)).adopt(odd_dir)
        for name in ("whole", "cut")
    )
    service.serve_requests(unchunked_warehouse, *inputs)
    with monkeypatch.context() as patch:
        patch.setattr(paging, "MAX_PAGES_IN_ROW", max_pages)
        outcomes_df = service.serve_requests(chunked_warehouse, *inputs, sheet_size=2)
    assert_same_rows(
        outcomes_df, requests.service_channel_requests(read_tables(odd_dir))
    )

    chunks = to_dicts(
        chunked_warehouse.table("archive/channels", file_format="json").read()
    )
    assert (
        max(len(chunk["videos"]) for chunk in chunks)
        == 2
        < max(chunk["videos_count"] for chunk in chunks)
    )
    assert all(
        chunk["n_sheets"] == max(-(-chunk["videos_count"] // 2), 1) for chunk in chunks
    )

    for read_table in (
        lambda warehouse: Archive(warehouse).index.read(),
        lambda warehouse: Archive(warehouse).inventory(),
        lambda warehouse: Archive(warehouse).channel_files(),
        lambda warehouse: Archive(warehouse).daily_files(),
        lambda warehouse: service.read_raw(warehouse),
        lambda warehouse: warehouse.core.read(),
        lambda warehouse: warehouse.history.read().drop("version_id"),
    ):
        assert_same_rows(read_table(chunked_warehouse), read_table(unchunked_warehouse))


def test_small_batch_writes_only_affected_videos(spark, warehouse, monkeypatch):
    monkeypatch.setattr(KeyedTable, "max_patches", 1)
    stage(warehouse, video("a", 0), video("other"))
    refresh(warehouse, march_datetime(1))
    service.store_results(
        warehouse, make_extractions_df(spark, (1, "Chan", march_datetime(2)))
    )
    for table in (warehouse.core, warehouse.history):
        assert set(sorted_column_values(table.read_since(1), "video_id")) == {"a"}

    service.store_results(
        warehouse, make_extractions_df(spark, (2, "Chan", march_datetime(3)))
    )
    versions = to_dicts(warehouse.history.read())
    assert len(distinct_tuples(versions, "version_id")) == len(versions)
    assert distinct_tuples(versions, "video_id", "view_count", "valid_to") == {
        ("a", 0, march_datetime(2)),
        ("a", 1, march_datetime(3)),
        ("a", 2, None),
        ("other", 10, None),
    }
    assert distinct_tuples(warehouse.core.read(), "video_id", "view_count") == {
        ("a", 2),
        ("other", 10),
    }


def test_incremental_batch_does_not_scan_core_closed_versions_or_other_days(
    spark, warehouse, monkeypatch
):
    """Table._load is patched to fail as soon as Spark reads a row from any of the forbidden folders."""
    service.store_results(
        warehouse,
        make_extractions_df(
            spark, (1, "Chan", march_datetime(1)), (2, "Chan", march_datetime(2))
        ),
    )
    raw_table = service.raw_extractions(warehouse)
    history_table = warehouse.history
    core_table = warehouse.core
    forbidden_folders = {
        *raw_table.parts["2025-03-01"],
        *history_table.parts[CLOSED_PART],
        *sum(core_table.parts.values(), []),
    }
    original_load = Table._load

    def guarded_load(table, folders, *args):
        df = original_load(table, folders, *args)
        return (
            df.where("raise_error('a barred folder was read') IS NULL")
            if forbidden_folders & set(folders)
            else df
        )

    monkeypatch.setattr(Table, "_load", guarded_load)
    outcomes_df = service.store_results(
        warehouse,
        make_extractions_df(
            spark, (2, "Chan", march_datetime(2)), (3, "Chan", march_datetime(2, 1))
        ),
    )
    assert distinct_tuples(outcomes_df, "result_id", "inserted_count") == {
        (2, 1),
        (3, 1),
    }
