"""Tests for incrementally updated reports and channel health."""

from datetime import date

from reelhouse.operators.monitoring import channel_health
from reelhouse.operators.sketches import (
    estimate_coverage_by_period,
    build_daily_sketches,
)
from reelhouse.plans import reporting
from reelhouse.sources.inputs import read_input
from reelhouse.streaming.runner import deliveries
from tests.expected import expected_rows
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    march_datetime,
    record,
    distinct_tuples,
)


def test_quota_ledger_matches_single_run_after_duplicate_and_overlapping_batches(
    spark, warehouse, odd_dir
):
    calls_df = read_input(spark, odd_dir, "api_calls")
    first_batch_df, second_batch_df = deliveries(calls_df, "logged_at", 2)
    for batch_df in (
        second_batch_df,
        first_batch_df,
        second_batch_df,
        calls_df.where("call_id % 3 = 0"),
        calls_df.limit(0),
    ):
        ledger_df = reporting.update_quota_ledger(warehouse, batch_df)
    assert_same_rows(ledger_df, expected_rows("quota_ledger", odd_dir))


def test_duplicate_feed_batch_is_counted_once(spark, warehouse, sample_dir):
    feed_df = read_input(spark, sample_dir, "video_snapshots")
    first_batch_df = feed_df.where("list_pos % 2 = 0")
    second_batch_df = feed_df.where("list_pos % 2 = 1")
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        sketches_df = reporting.update_coverage_sketches(warehouse, batch_df)
    columns = ("period", "period_start", "n_rows", "approx_channels")
    assert distinct_tuples(
        estimate_coverage_by_period(sketches_df), *columns
    ) == distinct_tuples(
        estimate_coverage_by_period(build_daily_sketches(feed_df)), *columns
    )
    assert (
        reporting.estimate_coverage_between(
            warehouse, date(2025, 1, 1), date(2026, 1, 1)
        )
        .first()
        .n_rows
        == feed_df.count()
    )


def test_channel_health_groups_by_normalized_handle(spark):
    requests = [
        {"request_id": n, "channel_handle": handle}
        for n, handle in enumerate(["Chan", "@chan", "chan ", "@b"])
    ]
    calls = [
        {
            "call_id": n,
            "attempt": 1,
            "request_id": n,
            "called_at": march_datetime(1),
            "http_status": 200,
        }
        for n in range(4)
    ]
    health_df = channel_health(
        make_input_df(spark, "video_snapshots", record(1, "a", 5, march_datetime(1))),
        make_input_df(spark, "task_runs"),
        make_input_df(spark, "fetch_requests", *requests),
        make_input_df(spark, "api_calls", *calls),
        march_datetime(1, 6),
    )
    assert distinct_tuples(health_df, "channel", "records", "quota_units", "fresh") == {
        ("chan", 1, 3, True),
        ("b", 0, 1, False),
    }
