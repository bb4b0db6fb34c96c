"""Tests for query plan properties that affect scalability but are not visible in query results."""

import io
import re
from contextlib import redirect_stdout

import pytest

from reelhouse import queries
from reelhouse.functions.timestamps import instant
from reelhouse.operators import envelopes, fetch, history, upsert
from reelhouse.operators.standardize import standardize
from reelhouse.plans.loads import load_feed
from reelhouse.plans.refresh import refresh
from reelhouse.session import shuffle_partitions, temporary_settings
from reelhouse.sources.inputs import read_fetches, read_input
from reelhouse.sources.warehouse import VideoTable, Warehouse
from tests.expected import expected_rows
from tests.helpers import assert_same_rows, march_datetime

QUERIES = queries.discover_queries()


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "snapshot_file_audit": 0,
        "parse_durations": 1,
        "classify_content": 1,
        "flatten_items_full": 1,
        "extraction_statistics": 1,
        "history_as_of": 1,
        "history_integrity": 1,
        "history_change_log": 1,
        "counter_anomalies": 1,
        "recent_channel_videos": 1,
        "staging_validation": 1,
        "quota_admission": 1,
        "fetch_cost_estimates": 1,
        "video_daily_growth": 2,
        "threshold_profile": 2,
        "content_type_summary": 3,
        "layer_reconciliation": 3,
        "video_id_batches": 2,
    }.items(),
)
def test_reports_run_in_jvm_within_shuffle_limit(spark, sample_dir, name, shuffles):
    plan_nodes = steps(QUERIES[name](spark, sample_dir))
    assert plan_nodes.count("Exchange") <= shuffles
    assert not [
        node for node in plan_nodes if re.search("Cartesian|Broadcast|Python", node)
    ]


def test_loads_shuffle_each_input_once(spark, warehouse, sample_dir):
    feed_df = read_input(spark, sample_dir, "video_snapshots")
    staging_df = warehouse.adopt(sample_dir).staging.read()
    videos_df = upsert.with_audit_timestamps(standardize(staging_df), march_datetime(1))
    observations_df = videos_df.withColumnRenamed("created_at", "valid_from")
    for df, expected_shuffles in (
        (upsert.merge_feed(staging_df, feed_df), 2),
        (upsert.upsert_core(warehouse.core.read(), videos_df), 2),
        (
            history.apply_observations(
                warehouse.history.read_open(), observations_df, 2
            ),
            1,
        ),
        (history.rebuild(feed_df), 1),
        (envelopes.nest_feed(feed_df), 1),
    ):
        assert steps(df).count("Exchange") == expected_shuffles


def test_bucketed_warehouse_refreshes_core_without_shuffle(
    spark, warehouse, tmp_path, odd_dir
):
    feed_df = read_input(spark, odd_dir, "video_snapshots")
    bucketed_warehouse = Warehouse(spark, str(tmp_path / "team's data"), bucketed=True)
    for target_warehouse in (
        warehouse.adopt(odd_dir),
        bucketed_warehouse.adopt(odd_dir),
    ):
        for day in (10, 20):
            load_feed(
                target_warehouse,
                feed_df.where(feed_df.landed_at < instant(march_datetime(day))),
            )
            refresh(target_warehouse, march_datetime(day))
    for name in ("staging_videos", "core_videos"):
        assert_same_rows(
            bucketed_warehouse.stored(name).read(), warehouse.stored(name).read()
        )
        assert len(
            bucketed_warehouse.stored(name).read().inputFiles()
        ) <= shuffle_partitions(spark)

    staging_df = bucketed_warehouse.staging.read_for_upsert()
    core_df = bucketed_warehouse.core.read_for_upsert()
    assert steps(upsert.merge_feed(staging_df, feed_df)).count("Exchange") == 1
    assert (
        steps(
            upsert.upsert_core(
                core_df,
                upsert.with_audit_timestamps(
                    standardize(staging_df), march_datetime(21)
                ),
            )
        ).count("Exchange")
        == 0
    )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "name",
    [
        "daily_ingest",
        "load_staging_from_files",
        "staging_merge",
        "core_upsert",
        "refresh_core_and_history",
        "daily_run_end_to_end",
        "gated_load_by_channel",
        "refresh_with_rollback",
    ],
)
def test_cluster_loads_write_bucketed_tables_with_same_results(
    spark, sample_dir, monkeypatch, name
):
    folders = []
    original_draft_upserted = VideoTable.draft_upserted

    def spy_draft_upserted(table, merged_df):
        draft = original_draft_upserted(table, merged_df)
        folders.extend(draft.folders.values())
        return draft

    monkeypatch.setattr("reelhouse.sources.warehouse.on_cluster", lambda _: True)
    monkeypatch.setattr(VideoTable, "draft_upserted", spy_draft_upserted)
    assert_same_rows(QUERIES[name](spark, sample_dir), expected_rows(name, sample_dir))
    assert folders and all("buckets" in folder for folder in folders)


@pytest.mark.parametrize("sheet_size", [2, envelopes.RECORDS_PER_CHUNK])
def test_snapshots_are_built_without_materializing_videos(
    spark, sample_dir, sheet_size
):
    chunks_df = fetch.build_scheduled_extractions(
        *read_fetches(spark, sample_dir), sheet_size
    )
    wide_schemas = [
        schema
        for schema in re.findall("ReadSchema: (.*)", get_query_plan(chunks_df))
        if "description:" in schema
    ]
    assert len(wide_schemas) == 1 and "video_items:" in wide_schemas[0]


@pytest.mark.parametrize(
    "name",
    [
        "content_type_summary",
        "recent_channel_videos",
        "trending_videos",
        "history_as_of",
        "flatten_items_full",
        "latest_snapshot_file",
        "extraction_statistics",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    limit_modes = re.findall(
        r"row_number\(\), \d+, (Partial|Final)",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )
    assert limit_modes.count("Partial") == limit_modes.count("Final") > 0


@pytest.mark.parametrize(
    "name, unread",
    [
        ("content_type_summary", "description"),
        ("trending_videos", "description"),
        ("format_checks", "title"),
        ("archive_file_names", "videos"),
        ("unavailable_videos", "snippet"),
        ("channel_daily_totals", "title"),
    ],
)
def test_scans_prune_unused_wide_columns(spark, sample_dir, name, unread):
    schemas = re.findall(
        "ReadSchema: (.*)", get_query_plan(QUERIES[name](spark, sample_dir))
    )
    assert schemas and not any(re.search(rf"\b{unread}:", schema) for schema in schemas)


@pytest.mark.parametrize(
    "name, condition",
    [
        ("history_open_versions", "IsNull(valid_to)"),
        ("history_as_of", "LessThanOrEqual(valid_from"),
        ("quota_admission", "EqualTo(attempt,1)"),
        ("quota_status", "LessThan(called_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, condition):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", get_query_plan(QUERIES[name](spark, sample_dir))
    )
    assert condition in pushed_filters
