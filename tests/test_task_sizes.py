"""Rows sorted per task stay bounded even with few shuffle partitions. These tests use a synthetic feed."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelhouse.operators.backfill import build_staging_states
from reelhouse.operators.history import apply_observations
from reelhouse.operators.skew import HOT_KEY_SETTING
from reelhouse.operators.timeline import Timeline, row_number
from reelhouse.plans import history
from reelhouse.plans.backfill import backfill
from reelhouse.queries.loading import backfill_daily_refreshes
from reelhouse.session import TASK_ROWS_SETTING, temporary_settings
from reelhouse.sources.tables import PATCHES_PART
from reelhouse.streaming.loads import HistoryStream
from reelhouse.streaming.runner import replay
from tests.expected import expected_rows
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    march_datetime,
    record,
    distinct_tuples,
)
from tests.test_plans import get_query_plan

TASK_ROWS = 500
VIDEOS, DAYS = 2000, 5
ALL_VERSIONS = {
    (str(video), day + 1, day) for video in range(VIDEOS) for day in range(DAYS)
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        TASK_ROWS_SETTING: str(TASK_ROWS),
        HOT_KEY_SETTING: "100",
        "spark.sql.shuffle.partitions": "2",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def feed(spark):
    """Return daily snapshots in which each video's view count increases by one per day."""
    template_df = make_input_df(
        spark, "video_snapshots", record(0, "", 0, march_datetime(1))
    )
    day = F.expr(f"id div {VIDEOS}")
    video_id = F.col("id") % VIDEOS
    timestamp = F.timestamp_add("DAY", day, "extracted_at")
    return (
        spark.range(VIDEOS * DAYS)
        .crossJoin(template_df)
        .withColumns(
            {
                "extraction_id": day,
                "list_pos": video_id.cast("int"),
                "video_id": video_id.cast("string"),
                "view_count": day.cast("string"),
                "extracted_at": timestamp,
                "landed_at": timestamp,
            }
        )
        .drop("id")
    )


def max_rows_per_group(df, group_col):
    return (
        df.select(group_col.alias("place"))
        .groupBy("place")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("keys", [2000, 2])
def test_timeline_bounds_task_size_for_regular_and_hot_keys(spark, keys):
    df = spark.range(10_000).selectExpr("id", f"id % {keys} AS key")
    numbered_df = Timeline.of(df, ["key"], ["id"]).add(place=row_number(first=0)).rows
    assert (
        numbered_df.where(f"place = id div {keys}").count()
        == numbered_df.count()
        == 10_000
    )
    assert (
        max_rows_per_group(numbered_df.where("place >= 0"), F.spark_partition_id())
        < 3 * TASK_ROWS
    )


def test_history_stream_bounds_task_size_for_large_batch(warehouse, feed):
    job = HistoryStream(warehouse)
    assert (
        distinct_tuples(replay(job, feed), "video_id", "version_no", "view_count")
        == ALL_VERSIONS
    )
    assert (
        max_rows_per_group(job.table.read_parts(job.table.parts), F.input_file_name())
        < 2 * TASK_ROWS
    )


def test_late_record_correction_bounds_task_size_for_patches_and_changes(
    spark, warehouse, feed
):
    history.rebuild_history(warehouse, feed.where("extraction_id <> 2"))
    no_broadcast_or_coalesce_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with temporary_settings(spark, no_broadcast_or_coalesce_settings):
        changes_df = history.correct_history(
            warehouse, feed, feed.where("extraction_id = 2")
        )
    assert sorted(changes_df.groupBy("extraction_id", "change").count().collect()) == [
        (1, "reclosed", VIDEOS),
        (2, "added", VIDEOS),
    ]
    for written_df in (
        history.event_history(warehouse).read_parts([PATCHES_PART]),
        changes_df,
    ):
        assert max_rows_per_group(written_df, F.input_file_name()) < 2 * TASK_ROWS


def test_rebuild_bounds_scan_and_write_task_size_for_highly_compressed_feed(
    spark, warehouse, feed, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_rebuild = history.history.rebuild

    def rebuild_spy(df):
        max_partition_sizes.append(max_rows_per_group(df, F.spark_partition_id()))
        return original_rebuild(df)

    monkeypatch.setattr(history.history, "rebuild", rebuild_spy)
    pq.write_table(
        feed.toArrow(),
        tmp_path / "feed.parquet",
        row_group_size=100,
        compression="zstd",
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "2",
        },
    ):
        versions_df = history.rebuild_history(
            warehouse, spark.read.parquet(str(tmp_path / "feed.parquet"))
        )
    assert (
        distinct_tuples(versions_df, "video_id", "version_no", "view_count")
        == ALL_VERSIONS
    )
    assert max_rows_per_group(versions_df, F.input_file_name()) < 2 * TASK_ROWS
    # Use a looser bound because the splits covering the Parquet footer contain no rows.
    assert max(max_partition_sizes) < 3 * TASK_ROWS


def test_multi_day_backfill_bounds_task_size(warehouse, feed):
    backfill(warehouse, feed)
    versions_df = warehouse.history.read_parts(warehouse.history.parts)
    assert distinct_tuples(versions_df, "video_id", "valid_from", "view_count") == {
        (video_id, march_datetime(version_no + 1), views)
        for video_id, version_no, views in ALL_VERSIONS
    }
    assert max_rows_per_group(versions_df, F.input_file_name()) < 2 * TASK_ROWS


def test_small_backfill_bounds_task_size_for_existing_staging_rows(spark, feed):
    staging_df = feed.where("extraction_id = 0").withColumnRenamed(
        "landed_at", "ingested_at"
    )
    states_df = build_staging_states(
        staging_df,
        make_input_df(spark, "video_snapshots", record(9, "7", 1, march_datetime(9))),
        march_datetime(9).date(),
    )
    assert states_df.count() == VIDEOS
    assert max_rows_per_group(states_df, F.spark_partition_id()) < 1.5 * TASK_ROWS


def test_backfill_sorts_versions_once_without_duplicating_text_columns(
    spark, warehouse, feed, monkeypatch
):
    writes = []
    original_save = DataFrameWriter.save
    original_settings = spark.conf.getAll

    def save_spy(writer, *args, **kwargs):
        if "partitionBy" in kwargs:
            writes.append(
                (
                    get_query_plan(writer._df),
                    int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
                )
            )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    backfill(warehouse, feed)
    ((plan, max_concurrent_writers),) = writes
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    assert "struct(title" not in plan
    assert max_concurrent_writers > len(warehouse.history.parts) == 2
    assert spark.conf.getAll == original_settings


def test_backfill_with_small_tasks_handles_null_ids_duplicates_and_malformed_counts(
    spark, odd_dir
):
    with temporary_settings(spark, {TASK_ROWS_SETTING: "50"}):
        versions_df = backfill_daily_refreshes(spark, odd_dir)
    assert_same_rows(versions_df, expected_rows("backfill_daily_refreshes", odd_dir))


@pytest.mark.parametrize("hot_key_rows", ["100", "1"])
def test_apply_observations_uses_null_safe_comparison_with_previous_row(
    spark, warehouse, hot_key_rows
):
    titles = ["a", None, "a", "a", None, None, "", "a"]
    rows = [
        {
            "video_id": video_id,
            "version_id": day,
            "valid_from": march_datetime(day),
            "title": title,
        }
        for video_id in (None, "v")
        for day, title in enumerate(titles, 1)
    ]
    versions_df = make_input_df(
        spark,
        "video_history",
        *rows,
        {"video_id": "all null", "valid_from": march_datetime(9)},
    )
    stored_df = warehouse.history.read_open().unionByName(
        versions_df.where("version_id <= 2"), allowMissingColumns=True
    )
    with temporary_settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        result_df = apply_observations(
            stored_df, versions_df.where("version_id > 2 OR version_id IS NULL"), 1
        )
    assert distinct_tuples(
        result_df.where("opened_by_load = 1"), "video_id", "valid_from"
    ) == {
        ("all null", march_datetime(9)),
        *(
            (video_id, march_datetime(day))
            for video_id in (None, "v")
            for day in (3, 5, 7, 8)
        ),
    }
