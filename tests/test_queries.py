"""Check every query's output schema and compare exact queries with their SQL or brute-force reference."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse import queries
from reelhouse.errors import EmptyInputError
from reelhouse.session import temporary_settings
from tests.columns import COLUMNS
from tests.expected import BRUTE_FORCE, SQL_STATEMENTS, expected_rows
from tests.helpers import LOW_HOT_KEY_THRESHOLD_CONF, assert_same_rows, to_dicts

QUERIES = queries.discover_queries()
EXACT_QUERIES = [*SQL_STATEMENTS, *BRUTE_FORCE]
# These queries are checked against error bounds in test_estimates.py instead.
APPROXIMATE_QUERIES = [
    "approx_distinct_videos",
    "approx_view_quantiles",
    "approx_frequent_tags",
    "learn_video_category",
    "forecast_video_views",
]

QUERIES_REQUIRING_STAGING_ROWS = {
    "refresh_core_and_history",
    "refresh_retry_after_stop",
    "daily_run_end_to_end",
}

# One query for each operator that has a separate plan for hot keys.
SPLIT_PLAN_QUERIES = [
    "video_id_batches",
    "extract_channel_snapshots",
    "history_apply",
    "history_apply_service",
    "history_rebuild",
    "history_repair",
    "history_integrity",
    "history_change_log",
    "backfill_daily_refreshes",
    "channel_archive_listing",
    "channel_views_timeline",
    "daily_archive",
    "extraction_log",
    "quota_admission",
    "fetch_cost_estimates",
    "run_metrics",
    "counter_anomalies",
    "extraction_diff",
    "stream_history",
    "stream_quota_alerts",
    "failure_streaks",
    "page_fetch_audit",
    "export_staging_snapshots",
    "history_late_corrections",
    "live_api_extraction",
]


@pytest.fixture(scope="class")
def results(request, spark):
    """Yield result futures for the test class's selected queries. Small queries mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.cls.tables)

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
            COLUMNS[name].split()
        )
        rows = to_dicts(
            result_df.select("table_name", "part")
            if name == "reclaimable_storage"
            else result_df
        )
        if name == "raw_extraction_append":
            return [{**row, "raw_data": json.loads(row["raw_data"])} for row in rows]
        return rows

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with temporary_settings(spark, request.cls.settings), ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_all_queries_are_covered():
    assert (
        sorted(EXACT_QUERIES + APPROXIMATE_QUERIES)
        == sorted(QUERIES)
        == sorted(COLUMNS)
    )


class TestOnOddRows:
    tables, settings = "odd_dir", {}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, results, odd_dir, name):
        assert_same_rows(results[name].result(), expected_rows(name, odd_dir))

    @pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
    def test_columns(self, results, name):
        results[name].result()


class TestWithHotKeysSplit:
    tables, settings = "odd_dir", LOW_HOT_KEY_THRESHOLD_CONF

    @pytest.mark.parametrize("name", SPLIT_PLAN_QUERIES)
    def test_result(self, results, odd_dir, name):
        assert_same_rows(results[name].result(), expected_rows(name, odd_dir))


class TestOnSampleTables:
    tables, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, results, sample_dir, name):
        assert_same_rows(results[name].result(), expected_rows(name, sample_dir))


class TestOnEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, results, empty_dir, name):
        if name in QUERIES_REQUIRING_STAGING_ROWS:
            with pytest.raises(EmptyInputError):
                results[name].result()
        else:
            assert_same_rows(results[name].result(), expected_rows(name, empty_dir))
