"""The daily data quality job. It reports and alerts, but never blocks a load or modifies a checked table."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.errors import JOB_ERRORS
from reelhouse.operators import checks, rules
from reelhouse.operators.keyed import union_by_name
from reelhouse.session import run_in_parallel, create_local_df
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CHECK_RESULT_SCHEMA = "check_name string, observed bigint, status string"

# A suite's status and its per-check results.
SuiteResult = tuple[str, DataFrame]


def combine_statuses(statuses: Iterable[str]) -> str:
    """Return the highest-priority status (FAILED > ERROR > PASSED), or SKIPPED if nothing was checked."""
    distinct_statuses = set(statuses)
    return next(
        (
            status
            for status in ("FAILED", "ERROR", "PASSED")
            if status in distinct_statuses
        ),
        "SKIPPED",
    )


def quality_report(
    warehouse: Warehouse, rule_table: DataFrame, run_time: datetime
) -> DataFrame:
    """Run the completeness, consistency and standard-rule suites in parallel, and append a report to `quality_reports`.

    A suite that cannot run is reported as ERROR without affecting the others. Only FAILED suites fail the overall
    report and are listed in an alert.
    """
    suites = {
        "completeness": lambda: _collect_suite_result(
            checks.completeness(warehouse.core.read(), warehouse.core.ids_verified)
        ),
        "consistency": lambda: _collect_suite_result(
            checks.consistency(warehouse.core.read())
        ),
        "rules": lambda: _run_rule_suite(
            warehouse, rule_table.where("suite = 'standard'")
        ),
    }
    tasks = [
        partial(_try_run_suite, warehouse.spark, name, suite)
        for name, suite in suites.items()
    ]
    suite_results = dict(zip(suites, run_in_parallel(warehouse.spark, *tasks)))
    failed_suites = [
        suite for suite, (status, _) in suite_results.items() if status == "FAILED"
    ]
    overall_status = "FAILED" if failed_suites else "PASSED"
    report = union_by_name(
        *(
            results.selectExpr(
                f"'{suite}' AS suite",
                "*",
                f"'{status}' AS suite_status",
                f"'{overall_status}' AS overall_status",
            )
            for suite, (status, results) in suite_results.items()
        )
    )
    tasks = [partial(warehouse.record, "quality_reports", run_time, report)]
    if failed_suites:
        tasks.append(
            partial(
                warehouse.raise_alert,
                "quality",
                run_time,
                "report",
                ", ".join(failed_suites),
                "suites failed",
            )
        )
    return run_in_parallel(warehouse.spark, *tasks)[0]


def rule_scan(
    warehouse: Warehouse, rule_table: DataFrame, run_time: datetime
) -> tuple[str, DataFrame]:
    """Evaluate all rules against the warehouse. Return the scan status and the results appended to `rule_scans`."""
    results = warehouse.record(
        "rule_scans", run_time, _evaluate_warehouse_rules(warehouse, rule_table)
    )
    status = _get_suite_status(results)
    log.info("rule scan %s", status)
    return status, results


def _evaluate_warehouse_rules(warehouse: Warehouse, rule_table: DataFrame) -> DataFrame:
    verified_tables = [
        name
        for name in ("staging_videos", "core_videos")
        if warehouse.stored(name).ids_verified
    ]
    return rules.evaluate_rules(rule_table, warehouse.read_stored(), verified_tables)


def _get_suite_status(results: DataFrame) -> str:
    return combine_statuses(results.select(F.collect_set("status")).first()[0])


def _collect_suite_result(suite: DataFrame) -> SuiteResult:
    """Collect a built-in suite's results to the driver. There are only a few, and this avoids a second table scan."""
    results = [
        row.asDict()
        for row in suite.selectExpr(
            "check_name", "bad_rows AS observed", "status"
        ).collect()
    ]
    return combine_statuses(check["status"] for check in results), create_local_df(
        suite.sparkSession, results, _CHECK_RESULT_SCHEMA
    )


def _run_rule_suite(warehouse: Warehouse, rule_table: DataFrame) -> SuiteResult:
    results = _evaluate_warehouse_rules(warehouse, rule_table).selectExpr(
        "'rule_' || rule_id AS check_name", "observed", "status"
    )
    status = _get_suite_status(results)
    return (
        _placeholder_result(warehouse.spark, "none", status)
        if status == "SKIPPED"
        else (status, results)
    )


def _placeholder_result(spark: SparkSession, name: str, status: str) -> SuiteResult:
    return status, create_local_df(
        spark, [{"check_name": name, "status": status}], _CHECK_RESULT_SCHEMA
    )


def _try_run_suite(
    spark: SparkSession, name: str, suite: Callable[[], SuiteResult]
) -> SuiteResult:
    try:
        return suite()
    except JOB_ERRORS:
        log.exception("the %s suite could not run", name)
        return _placeholder_result(spark, "not_run", "ERROR")
