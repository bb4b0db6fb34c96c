"""Tests for data quality gates, reports and alerts."""

import pytest

from reelhouse.errors import QualityGateError
from reelhouse.operators import checks
from reelhouse.plans import gated, quality, reporting
from reelhouse.plans.refresh import guarded_core_refresh, refresh
from reelhouse.sources.inputs import read_input
from tests.helpers import (
    sorted_column_values,
    fail_next_commit,
    make_input_df,
    march_datetime,
    record,
    stage,
    distinct_tuples,
    video,
)

NO_NEGATIVE_VIEWS = {
    "rule_id": 1,
    "suite": "standard",
    "table_name": "core_videos",
    "metric": "invalid_count",
    "column_name": "view_count",
    "comparator": "=",
    "threshold": 0,
    "valid_min": 0,
}
BROKEN_RULE = {**NO_NEGATIVE_VIEWS, "rule_id": 2, "column_name": "absent"}


def alerts(warehouse):
    return distinct_tuples(warehouse.table("alerts").read(), "job", "stage", "subject")


@pytest.mark.parametrize(
    "views, status, failed_stage",
    [
        ("-1", "VALIDATION_FAILED", "validate"),
        ("n/a", "SAVE_FAILED", "save_core"),
        ("7", "SAVE_FAILED", "save_core"),
    ],
)
def test_failed_gated_load_reports_and_alerts_without_writing_core(
    warehouse, monkeypatch, views, status, failed_stage
):
    stage(warehouse, video("a"), video("b", views))
    fail_next_commit(monkeypatch, "core_videos")
    gated.gated_load(warehouse, march_datetime(1))
    assert warehouse.core.version == warehouse.history.version == 0
    assert distinct_tuples(
        warehouse.table("gated_load_reports").read(), "status", "records_saved"
    ) == {(status, 0)}
    assert alerts(warehouse) == {("gated_load", failed_stage, "staging_videos")}


def test_invalid_rows_block_only_their_own_channel(warehouse):
    stage(
        warehouse,
        video("a"),
        video("b", channel_handle=None),
        video("c", title="", channel_handle=None),
    )
    gated.gated_load_by_channel(warehouse, march_datetime(1))
    assert sorted_column_values(warehouse.core.read(), "video_id") == ["a"]
    assert alerts(warehouse) == {("gated_load_by_channel", "validate", None)}


def test_quality_gate_error_lists_failed_checks(spark):
    checks.require_passed(
        checks.validate_staging(make_input_df(spark, "staging_videos", video("a")))
    )
    with pytest.raises(QualityGateError, match="missing_title, negative_view_count"):
        checks.require_passed(
            checks.validate_staging(
                make_input_df(spark, "staging_videos", video("a", -1, title=None))
            )
        )


def test_detects_duplicate_ids_in_stored_tables(spark):
    core_df = make_input_df(
        spark,
        "core_videos",
        *[{"video_id": None}] * 2,
        {"title": "x"},
        {"video_id": "a"},
        {"video_id": "A"},
    )
    assert ("duplicate_video_id", 1) in distinct_tuples(
        checks.completeness(core_df), "check_name", "bad_rows"
    )
    stored_tables = {
        "core_videos": core_df,
        **{
            name: make_input_df(spark, name)
            for name in ("staging_videos", "video_history")
        },
    }
    duplicates_df = checks.duplicate_keys(
        make_input_df(spark, "video_snapshots"), stored_tables
    )
    assert distinct_tuples(
        duplicates_df, "table_name", "video_id", "n_rows", "distinct_rows"
    ) == {("core_videos", None, 3, 2)}


def test_guarded_refresh_publishes_or_rolls_back_atomically(spark, warehouse):
    rules_df = make_input_df(spark, "quality_rules", NO_NEGATIVE_VIEWS, BROKEN_RULE)
    stage(warehouse, video("a", 1))
    assert (
        sorted_column_values(
            guarded_core_refresh(warehouse, rules_df, march_datetime(1)), "outcome"
        )
        == ["PUBLISHED"] * 2
    )
    stage(warehouse, video("a", 2), video("b", -1))
    assert (
        sorted_column_values(
            guarded_core_refresh(warehouse, rules_df, march_datetime(2)), "outcome"
        )
        == ["ROLLED_BACK"] * 2
    )
    assert distinct_tuples(
        warehouse.core.read(), "video_id", "view_count", "updated_at"
    ) == {("a", 1, march_datetime(1))}
    assert alerts(warehouse) == {("guarded_refresh", "check_candidate", "core_videos")}


def test_suite_error_does_not_stop_other_suites(spark, warehouse, monkeypatch):
    warehouse.core.overwrite(make_input_df(spark, "core_videos", {"video_id": "a"}))
    monkeypatch.setattr(checks, "consistency", lambda core: core.select("absent"))
    quality.quality_report(
        warehouse,
        make_input_df(spark, "quality_rules", NO_NEGATIVE_VIEWS),
        march_datetime(1),
    )
    assert distinct_tuples(
        warehouse.table("quality_reports").read(), "suite", "suite_status", "run_time"
    ) == {
        ("completeness", "FAILED", march_datetime(1)),
        ("consistency", "ERROR", march_datetime(1)),
        ("rules", "PASSED", march_datetime(1)),
    }
    assert alerts(warehouse) == {("quality", "report", "completeness")}
    assert warehouse.core.version == 1


def test_evaluates_every_rule_in_large_rule_set(spark, warehouse):
    """Rule n has valid_min = n and view counts range from 0 to 49, so min(n, 50) rows violate it."""
    stage(warehouse, *(video(str(views), views) for views in range(50)))
    refresh(warehouse, march_datetime(1))
    rule_rows = [
        {**NO_NEGATIVE_VIEWS, "rule_id": n, "valid_min": n} for n in range(1, 10_002)
    ]
    rules_df = make_input_df(spark, "quality_rules", *rule_rows)
    report_df = quality.quality_report(warehouse, rules_df, march_datetime(1))
    assert distinct_tuples(
        report_df.where("suite = 'rules'"),
        "check_name",
        "observed",
        "status",
        "overall_status",
    ) == {(f"rule_{n}", min(n, 50), "FAILED", "FAILED") for n in range(1, 10_002)}
    assert (
        sorted_column_values(
            guarded_core_refresh(warehouse, rules_df, march_datetime(2)), "outcome"
        )
        == ["ROLLED_BACK"] * 10_001
    )


def test_id_uniqueness_is_rechecked_after_verified_table_changes(spark, warehouse):
    stage(warehouse, video("a"))
    refresh(warehouse, march_datetime(1))
    assert warehouse.core.ids_verified
    warehouse.core.append(warehouse.core.read())
    rules_df = make_input_df(
        spark,
        "quality_rules",
        {**NO_NEGATIVE_VIEWS, "metric": "duplicate_count", "column_name": "video_id"},
    )
    failed_checks_df = quality.quality_report(
        warehouse, rules_df, march_datetime(1)
    ).where("status = 'FAILED'")
    assert sorted_column_values(failed_checks_df, "check_name") == [
        "duplicate_video_id",
        "rule_1",
    ]


def test_scan_without_rules_is_skipped(spark, warehouse):
    status, results_df = quality.rule_scan(
        warehouse, make_input_df(spark, "quality_rules"), march_datetime(1)
    )
    assert status == "SKIPPED" and results_df.isEmpty()


def test_accepted_and_quarantined_records_keep_raw_values(spark, warehouse):
    valid_record = record(1, "a", " 5", march_datetime(1))
    invalid_record = record(2, "", "n/a", march_datetime(1))
    quarantined_df = gated.screen_feed(
        warehouse,
        make_input_df(
            spark,
            "video_snapshots",
            valid_record,
            valid_record,
            invalid_record,
            invalid_record,
        ),
    )
    assert sorted_column_values(quarantined_df, "reasons") == [
        ["missing_video_id", "unreadable_count"]
    ]
    assert sorted_column_values(quarantined_df, "view_count") == ["n/a"]
    assert sorted_column_values(
        warehouse.table("screened_records").read_parts([gated.ACCEPTED]), "view_count"
    ) == [" 5"]


def test_rerun_does_not_duplicate_task_alerts(spark, warehouse, odd_dir):
    task_runs_df = read_input(spark, odd_dir, "task_runs")
    first_run_count = reporting.raise_task_alerts(warehouse, task_runs_df).count()
    assert (
        first_run_count
        and reporting.raise_task_alerts(warehouse, task_runs_df).count()
        == first_run_count
    )
