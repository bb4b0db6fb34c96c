"""The end-to-end daily pipeline as one restartable job."""

from datetime import datetime

from pyspark.sql import DataFrame

from reelhouse.plans.loads import JobRun, load_files
from reelhouse.plans.quality import quality_report
from reelhouse.plans.refresh import refresh
from reelhouse.session import create_local_df
from reelhouse.sources.warehouse import Warehouse


def run_daily_pipeline(
    warehouse: Warehouse, files_df: DataFrame, rules_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Load landed files into staging, refresh core and history, and run data quality checks on the updated tables.

    Returns the quality check results, plus the run's counters under suite `run`. Failed checks don't roll back the
    load. A rerun with the same run time skips completed loads and returns the same report. A run older than the
    latest one is rejected before it changes anything.
    """
    JobRun("refresh", run_time, run_time.isoformat()).require_latest(
        warehouse.core, warehouse.history
    )
    load_result = load_files(
        warehouse, files_df, JobRun("load_files", run_time, run_time.isoformat())
    )
    refresh_result = refresh(warehouse, run_time)
    report_df = quality_report(warehouse, rules_df, run_time).select(
        "suite", "check_name", "observed", "status"
    )
    counters = {
        "files_rejected": load_result.counts["files_rejected"],
        "records_loaded": load_result.counts["records_loaded"],
        "rows_rejected": refresh_result.rejected.count(),
        "core_inserted": refresh_result.core.counts["inserted"],
        "core_updated": refresh_result.core.counts["updated"],
        "history_inserted": refresh_result.history.counts["inserted"],
    }
    rows = [
        {"suite": "run", "check_name": name, "observed": n, "status": "DONE"}
        for name, n in counters.items()
    ]
    return report_df.unionByName(
        create_local_df(warehouse.spark, rows, report_df.schema)
    )
