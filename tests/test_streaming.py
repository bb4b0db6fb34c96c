"""Test that streaming results are unaffected by micro-batch boundaries, restarts and duplicate input."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse.queries import PERIOD_END
from reelhouse.sources.inputs import read_input
from reelhouse.sources.tables import KeyedTable
from reelhouse.streaming import loads
from reelhouse.streaming.loads import CoreStream, HistoryStream, StagingStream
from reelhouse.streaming.monitors import FreshnessGaps, QualityWindows, QuotaAlerts
from reelhouse.streaming.runner import deliveries, replay
from tests.expected import expected_rows
from tests.helpers import (
    assert_same_rows,
    sorted_column_values,
    fail_next_commit,
    make_input_df,
    march_datetime,
    record,
    distinct_tuples,
    video,
)

JOBS = {
    "stream_files_to_staging": StagingStream,
    "stream_core_upsert": CoreStream,
    "stream_history": HistoryStream,
    "stream_quality_windows": QualityWindows,
    "stream_quota_alerts": QuotaAlerts,
    "stream_freshness_gaps": lambda warehouse: FreshnessGaps(warehouse, PERIOD_END),
}


@pytest.mark.parametrize("name", JOBS)
def test_crash_before_commit_and_duplicate_rows_do_not_change_result(
    spark, warehouse, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "max_patches", 1)
    job = JOBS[name](warehouse.adopt(odd_dir, "staging_videos"))
    input_dir = warehouse.path("inbox")
    first_batch_df, second_batch_df, third_batch_df = deliveries(
        read_input(spark, odd_dir, job.source), job.arrival, 3
    )

    def write_batch_and_run(batch_df):
        if batch_df is not None:
            batch_df.write.mode("append").parquet(input_dir)
        job.start(job.watch(input_dir)).awaitTermination()

    write_batch_and_run(first_batch_df)
    fail_next_commit(monkeypatch, job.table.path)
    with pytest.raises(StreamingQueryException):
        write_batch_and_run(second_batch_df)
    write_batch_and_run(None)
    # Snapshot file names are unique, so only the other sources can redeliver a row.
    write_batch_and_run(
        third_batch_df
        if job.source == "snapshot_files"
        else third_batch_df.union(first_batch_df).union(second_batch_df)
    )
    assert_same_rows(job.result(), expected_rows(name, odd_dir))


def test_batch_committed_before_crash_is_not_reapplied(
    warehouse, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    job = StagingStream(warehouse)
    original_apply = StagingStream.apply
    input_dir.mkdir()
    (input_dir / "one.json").write_text(json.dumps({"videos": [video("a")]}))

    def apply_and_crash(*args):
        original_apply(*args)
        raise OSError("made-up outage")

    monkeypatch.setattr(StagingStream, "apply", apply_and_crash)
    with pytest.raises(StreamingQueryException):
        job.start(job.watch_loose_files(input_dir)).awaitTermination()
    job.start(job.watch_loose_files(input_dir)).awaitTermination()
    assert distinct_tuples(job.result(), "video_id", "records_applied") == {("a", 1)}


def test_stale_and_rejected_records_are_quarantined(spark, warehouse):
    job = HistoryStream(warehouse)
    rows = [
        record(1, "a", 5, march_datetime(1)),
        record(3, "a", 5, march_datetime(3)),
        record(2, "a", 9, march_datetime(2), landed_at=march_datetime(4)),
        record(4, "a", "n/a", march_datetime(5)),
    ]
    assert distinct_tuples(
        replay(job, make_input_df(spark, "video_snapshots", *rows)),
        "view_count",
        "valid_to",
    ) == {(5, None)}
    assert sorted_column_values(job.stale(), "extraction_id") == [
        2
    ] and sorted_column_values(job.rejected(), "extraction_id") == [4]


def test_history_stream_validates_each_record_once(spark, warehouse, monkeypatch):
    validation_count = spark.sparkContext.accumulator(0)
    original_trackable = loads.trackable

    @F.udf("boolean")
    def count_validation(is_valid):
        validation_count.add(1)
        return is_valid

    monkeypatch.setattr(
        loads, "trackable", lambda: count_validation(original_trackable())
    )
    rows = [
        record(day, "a" if day % 4 else None, day, march_datetime(day))
        for day in range(1, 21)
    ]
    assert (
        replay(
            HistoryStream(warehouse), make_input_df(spark, "video_snapshots", *rows)
        ).count()
        == 15
    )
    assert validation_count.value == len(rows)


@pytest.mark.parametrize("stream", [CoreStream, HistoryStream])
def test_rejected_records_keep_raw_values(spark, warehouse, stream):
    # These invalid values are synthetic test data.
    invalid_records = [
        record(1, None, 5, march_datetime(1), title=" padded ", tags=["x", None]),
        record(
            2,
            "",
            " 7",
            march_datetime(2),
            title=None,
            duration="P9999999999999999999999W",
        ),
        record(
            3, "a", "9" * 30, march_datetime(3), description="", published_at="soon"
        ),
    ]
    valid_record = record(4, "a", 5, march_datetime(4), title=None, like_count=None)
    job = stream(warehouse)
    result_df = replay(
        job,
        make_input_df(
            spark,
            "video_snapshots",
            *invalid_records,
            valid_record,
            *invalid_records,
            valid_record
        ),
    )
    assert_same_rows(
        result_df.select("title", "like_count"), [{"title": "", "like_count": 0}]
    )
    assert_same_rows(
        job.rejected(), make_input_df(spark, "video_snapshots", *invalid_records)
    )


def test_core_stream_is_stateless_and_resumes_from_target_table(
    spark, warehouse, monkeypatch
):
    job = CoreStream(warehouse)
    input_dir = warehouse.path("inbox")
    original_apply = CoreStream.apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise OSError("made-up outage")

    make_input_df(
        spark,
        "video_snapshots",
        record(2, "a", 9, march_datetime(2)),
        record(3, "", 1, march_datetime(2)),
    ).write.parquet(input_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CoreStream, "apply", apply_and_crash)
        job.start(job.watch(input_dir)).awaitTermination()
    make_input_df(
        spark,
        "video_snapshots",
        record(1, "a", 5, march_datetime(1), march_datetime(4)),
    ).write.mode("append").parquet(input_dir)
    job.start(job.watch(input_dir)).awaitTermination()
    assert distinct_tuples(job.result(), "view_count", "created_at", "updated_at") == {
        (9, march_datetime(2), march_datetime(4))
    }
    assert sorted_column_values(job.rejected(), "extraction_id") == [3]
    assert not Path(warehouse.path("checkpoints/core_stream/state")).exists()
