"""Reference implementations of the scheduled loads and the data quality report."""

import re
from collections import Counter
from datetime import datetime, time, timedelta

from reelhouse.schemas import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    RAW_FIELDS,
    REQUIRED_FIELDS,
    STAGING_COLUMNS,
    STANDARD_FIELDS,
    TRACKED_FIELDS,
)
from tests.brute_force import files
from tests.brute_force.store import InMemoryWarehouse
from tests.brute_force.values import (
    count,
    group_rows,
    sort_distinct_rows,
    select_columns,
    readable,
)

RUN_TIME = datetime(2025, 3, 1)


def merge(store, records):
    for record in sort_distinct_rows(records, *ARRIVAL_ORDER):
        non_null_fields = {
            name: record[name] for name in RAW_FIELDS if record[name] is not None
        }
        store.stage(non_null_fields, record["channel_handle"], record["landed_at"])


def faults(row):
    missing = {f"missing_{name}" for name in REQUIRED_FIELDS if not row[name]}
    return missing | {
        f"negative_{name}"
        for name in ("view_count", "like_count")
        if (count(row[name]) or 0) < 0
    }


def count_versions(versions):
    return {
        "versions": len(versions),
        "open_versions": sum(version["valid_to"] is None for version in versions),
    }


def report(store, rules):
    core_rows = store.core.values()
    violation_counts = {
        "completeness": {
            **{
                f"missing_{name}": sum(row[name] in (None, "") for row in core_rows)
                for name in ("video_id", "title", "published_at", "view_count")
            },
            "duplicate_video_id": 0,
        },
        "consistency": {
            "invalid_view_count": sum(
                (row["view_count"] or 0) < 0 for row in core_rows
            ),
            "invalid_published_at": sum(
                not re.match(
                    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d",
                    row["published_at"] or "",
                    re.ASCII,
                )
                for row in core_rows
            ),
            "negative_duration": sum(
                (row["duration_seconds"] or 0) < 0 for row in core_rows
            ),
        },
    }
    suites = {
        suite: {
            name: (observed, "FAILED" if observed else "PASSED")
            for name, observed in checks.items()
        }
        for suite, checks in violation_counts.items()
    }
    suites["rules"] = {
        f"rule_{rule['rule_id']}": store.judge(rule)
        for rule in rules
        if rule["suite"] == "standard"
    }
    suites["rules"] = suites["rules"] or {"none": (None, "SKIPPED")}
    severity = ["SKIPPED", "PASSED", "ERROR", "FAILED"].index
    suite_statuses = {
        suite: max((status for _, status in checks.values()), key=severity)
        for suite, checks in suites.items()
    }
    overall_status = "FAILED" if "FAILED" in suite_statuses.values() else "PASSED"
    return [
        {
            "suite": suite,
            "check_name": name,
            "observed": observed,
            "status": status,
            "suite_status": suite_statuses[suite],
            "overall_status": overall_status,
        }
        for suite, checks in suites.items()
        for name, (observed, status) in checks.items()
    ]


def staging_merge(tables):
    store = InMemoryWarehouse(tables)
    merge(store, tables["video_snapshots"])
    return [
        select_columns(row, [*STAGING_COLUMNS, "action"])
        for row in store.staging.values()
    ]


def core_upsert(tables):
    store = InMemoryWarehouse(tables)
    store.upsert_core(RUN_TIME)
    return [
        select_columns(row, [*CORE_COLUMNS, "action"]) for row in store.core.values()
    ]


def history_apply(tables):
    store = InMemoryWarehouse(tables)
    store.apply_history(RUN_TIME)
    columns = [
        "stored_version_id",
        *STANDARD_FIELDS,
        "channel_handle",
        "valid_from",
        "valid_to",
        "created_at",
        "updated_at",
        "action",
    ]
    return [select_columns(version, columns) for version in store.versions()]


def refresh_core_and_history(tables):
    store = InMemoryWarehouse(tables)
    store.upsert_core(RUN_TIME)
    store.apply_history(RUN_TIME)
    for video_id, row in store.staging.items():
        core_row, versions = store.core.get(video_id, {}), store.history[video_id]
        actions = {version["action"] for version in versions}
        history_action = (
            "changed"
            if "closed" in actions
            else "opened" if "inserted" in actions else "unchanged"
        )
        yield {
            "video_id": video_id,
            "core_action": core_row["action"] if readable(row) else "rejected",
            "history_action": history_action if readable(row) else "rejected",
            **select_columns(
                core_row,
                ["title", "content_type", "view_count", "created_at", "updated_at"],
            ),
            **count_versions(versions),
        }


def refresh_retry_after_stop(tables):
    store = InMemoryWarehouse(tables)
    store.upsert_core(RUN_TIME)
    store.apply_history(RUN_TIME + timedelta(minutes=5))
    for video_id in {*store.core, *store.history}:
        versions = store.history[video_id]
        yield {
            "video_id": video_id,
            **select_columns(
                store.core.get(video_id, {}), ["created_at", "updated_at"]
            ),
            **count_versions(versions),
            **{
                f"last_{column}": max(
                    (v[column] for v in versions if v[column]), default=None
                )
                for column in ("valid_from", "valid_to")
            },
        }


def refresh_with_rollback(tables):
    rules = [
        rule
        for rule in tables["quality_rules"]
        if (rule["suite"], rule["table_name"]) == ("standard", "core_videos")
    ]
    baseline = InMemoryWarehouse(tables)
    candidate = InMemoryWarehouse(tables)
    candidate.upsert_core(RUN_TIME)
    has_failures = any(candidate.judge(rule)[1] == "FAILED" for rule in rules)
    for rule in rules:
        (observed_before, _), (observed, status) = baseline.judge(
            rule
        ), candidate.judge(rule)
        yield {
            "rule_id": rule["rule_id"],
            "observed_before": observed_before,
            "observed_candidate": observed,
            "status": status,
            "outcome": "ROLLED_BACK" if has_failures else "PUBLISHED",
            "observed_after": observed_before if has_failures else observed,
        }


def gated_core_load(tables):
    store = InMemoryWarehouse(tables)
    staging_rows = tables["staging_videos"]
    for run_no, rows in enumerate(
        [
            staging_rows,
            [row for row in staging_rows if readable(row) and not faults(row)],
        ],
        1,
    ):
        failed_checks = (
            sorted(set().union(*map(faults, rows))) if rows else ["not_empty"]
        )
        status = (
            "VALIDATION_FAILED"
            if failed_checks
            else "SUCCESS" if all(map(readable, rows)) else "SAVE_FAILED"
        )
        saved_rows = rows if status == "SUCCESS" else []
        store.upsert_core(RUN_TIME, saved_rows)
        yield {
            "run_no": run_no,
            "status": status,
            "total_records": len(rows),
            "failed_checks": failed_checks,
            "records_validated": 0 if failed_checks else len(rows),
            "records_saved": len(saved_rows),
            "total_core_records": len(store.core),
            "alert": status != "SUCCESS",
        }


def gated_load_by_channel(tables):
    core = InMemoryWarehouse(tables).core
    for handle, rows in group_rows(tables["staging_videos"], "channel_handle").items():
        invalid_count = sum(bool(faults(row)) for row in rows)
        status = (
            "VALIDATION_FAILED"
            if invalid_count
            else "SUCCESS" if all(map(readable, rows)) else "SAVE_FAILED"
        )
        match_counts = Counter(
            row["video_id"] in core for row in rows if status == "SUCCESS"
        )
        yield {
            "channel_handle": handle,
            "status": status,
            "total_records": len(rows),
            "bad_rows": invalid_count,
            "inserted": match_counts[False],
            "updated": match_counts[True],
        }


def build_backfilled_store(tables):
    store = InMemoryWarehouse(tables)
    records = [
        {**record, "day": record["landed_at"].date()}
        for record in tables["video_snapshots"]
    ]
    for day, daily_records in sorted(group_rows(records, "day").items()):
        next_midnight = datetime.combine(day + timedelta(days=1), time())
        merge(store, daily_records)
        store.upsert_core(next_midnight)
        store.apply_history(next_midnight)
    return store


def backfill_daily_refreshes(tables):
    inserted = [
        version
        for version in build_backfilled_store(tables).versions()
        if version["action"] == "inserted"
    ]
    return [
        select_columns(version, ["video_id", "valid_from", "valid_to", *TRACKED_FIELDS])
        for version in inserted
    ]


def daily_run_end_to_end(tables):
    store = files.build_loaded_store(tables)
    run_time = datetime(2025, 4, 17)
    store.upsert_core(run_time)
    action_counts = Counter(row["action"] for row in store.core.values())
    run_metrics = {
        "files_rejected": len(tables["snapshot_files"])
        - len(files.well_formed(tables)),
        "records_loaded": sum(row["records_applied"] for row in store.staging.values()),
        "rows_rejected": len(store.staging) - len(store.accepted()),
        "core_inserted": action_counts["inserted"],
        "core_updated": action_counts["updated"],
        "history_inserted": store.apply_history(run_time),
    }
    yield from (
        {"suite": "run", "check_name": name, "observed": value, "status": "DONE"}
        for name, value in run_metrics.items()
    )
    yield from (
        select_columns(row, ["suite", "check_name", "observed", "status"])
        for row in report(store, tables["quality_rules"])
    )


def quality_report(tables):
    return report(InMemoryWarehouse(tables), tables["quality_rules"])


def rule_scan(tables):
    store = InMemoryWarehouse(tables)
    for rule in tables["quality_rules"]:
        observed, status = store.judge(rule)
        yield {
            **select_columns(
                rule, ["rule_id", "suite", "table_name", "metric", "column_name"]
            ),
            "observed": observed,
            "status": status,
        }
