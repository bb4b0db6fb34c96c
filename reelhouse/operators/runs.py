"""Reports, alerts and metrics from the scheduler's log of task attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import seconds_between, utc_day
from reelhouse.operators.skew import find_hot_keys
from reelhouse.operators.timeline import Timeline, sum_before

RUN_KEY = ("run_id", "job_name")
TASK_KEY = (*RUN_KEY, "task_name")

# The task that reports validated rows, and those that report saved rows.
VALIDATION_TASK = "validate"
WRITE_TASKS = ("load_staging", "upsert_core", "save_core")


def _tasks(task_runs: DataFrame) -> DataFrame:
    """Return one row per run and task, with its `final` attempt, attempt count, earliest start and latest end."""
    final_attempt = F.max_by(
        F.struct("task_state", "n_records", "channel_handle", "started_at", "ended_at"),
        F.struct("try_number", "task_run_id"),
    )
    return (
        task_runs.distinct()
        .groupBy(*TASK_KEY)
        .agg(
            final_attempt.alias("final"),
            F.count("*").alias("attempts"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("channel_handle").alias("channel_handle"),
        )
    )


def run_reports(task_runs: DataFrame) -> DataFrame:
    """Report each run's status (SUCCESS, FAILED or RUNNING, from final task attempts), retries, row counts and duration."""
    return _aggregate_runs(task_runs).drop("channel_handle")


def finished_runs(task_runs: DataFrame) -> DataFrame:
    """Return reports for finished runs, with their channel (the minimum handle if attempts disagree)."""
    return _aggregate_runs(task_runs).where("status <> 'RUNNING'")


def _aggregate_runs(task_runs: DataFrame) -> DataFrame:
    record_count_template = "zeroifnull(sum(final.n_records) FILTER (WHERE final.task_state = 'success' AND {}))"
    runs = (
        _tasks(task_runs)
        .groupBy(*RUN_KEY)
        .agg(
            F.expr(
                """CASE WHEN bool_or(final.task_state IN ('failed', 'upstream_failed')) THEN 'FAILED'
                       WHEN bool_and(final.task_state = 'success') THEN 'SUCCESS' ELSE 'RUNNING' END AS status"""
            ),
            F.expr(
                "sort_array(collect_list(if(final.task_state = 'failed', task_name, NULL))) AS failed_tasks"
            ),
            F.expr("sum(attempts) - count(*) AS retries"),
            F.expr(
                record_count_template.format(f"task_name = '{VALIDATION_TASK}'")
            ).alias("records_validated"),
            F.expr(record_count_template.format(f"task_name IN {WRITE_TASKS}")).alias(
                "records_saved"
            ),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("channel_handle").alias("channel_handle"),
        )
    )
    duration = F.when(
        F.col("status") != "RUNNING", seconds_between("started_at", "ended_at")
    )
    return runs.withColumn("duration_seconds", duration).drop("ended_at")


def failure_alerts(task_runs: DataFrame) -> DataFrame:
    """Return one row per task whose final attempt failed, with its run's execution date and blocked task count."""
    # Attempts are already aggregated, so each window partition has only one row per task of the run.
    run_window = f"OVER (PARTITION BY {', '.join(RUN_KEY)})"
    tasks = _tasks(task_runs).selectExpr(
        *TASK_KEY,
        "final.channel_handle",
        "coalesce(final.ended_at, final.started_at) AS failed_at",
        "attempts",
        f"date(min(started_at) {run_window}) AS execution_date",
        f"count_if(final.task_state = 'upstream_failed') {run_window} AS blocked_tasks",
        "final.task_state",
    )
    return tasks.where("task_state = 'failed'").drop("task_state")


def failure_streaks(task_runs: DataFrame, escalation_threshold: int = 2) -> DataFrame:
    """Find streaks of consecutive failed runs per channel and job. Unfinished runs don't break a streak.

    `recovered_at` is the start of the next successful run, or null while the streak is ongoing.
    """
    keys = ["channel_handle", "job_name"]
    timeline = Timeline.of(
        finished_runs(task_runs),
        keys,
        ["started_at", "run_id"],
        hot=find_hot_keys(task_runs, keys),
    )
    # Gaps and islands: a streak's failures and the success that ends it have the same number of preceding successes.
    numbered = timeline.add(
        successes_before=sum_before(F.expr("int(status = 'SUCCESS')"))
    ).rows
    streaks = numbered.groupBy(*keys, "successes_before").agg(
        F.expr("count_if(status = 'FAILED') AS failed_runs"),
        F.expr("min(started_at) AS first_failed_at"),
        F.expr("max(started_at) FILTER (WHERE status = 'FAILED') AS last_failed_at"),
        F.expr("max(started_at) FILTER (WHERE status = 'SUCCESS') AS recovered_at"),
    )
    should_escalate = F.col("failed_runs") >= escalation_threshold
    return (
        streaks.where("failed_runs > 0")
        .drop("successes_before")
        .withColumn("escalate", should_escalate)
    )


def run_metrics(task_runs: DataFrame) -> DataFrame:
    """Compute run counts, success rate, retries, rows saved, and mean, exact p95 and max duration per job and day.

    Spark's exact percentile would hold all of a day's durations in one buffer, so they are ranked instead:
    p95 is the shortest duration with at most 5% of the durations ranked after it.
    """
    keys = ["job_name", "day"]
    hot_keys = find_hot_keys(task_runs.withColumn("day", utc_day("started_at")), keys)
    runs = (
        run_reports(task_runs)
        .drop("failed_tasks")
        .withColumn("day", utc_day("started_at"))
    )
    has_duration = F.isnotnull("duration_seconds").cast("bigint")
    ranked = Timeline.of(runs, keys, ["duration_seconds", "run_id"], hot=hot_keys).add(
        faster=sum_before(has_duration), slower=sum_before(has_duration).backward()
    )
    return ranked.rows.groupBy(*keys).agg(
        F.expr("count(*) AS runs"),
        F.expr("count_if(status = 'SUCCESS') AS succeeded"),
        F.expr("count_if(status = 'FAILED') AS failed"),
        F.expr(
            "try_divide(count_if(status = 'SUCCESS'), count_if(status <> 'RUNNING')) AS success_rate"
        ),
        F.expr("sum(retries) AS retries"),
        F.expr("sum(records_saved) AS records_saved"),
        F.expr("avg(duration_seconds) AS avg_seconds"),
        F.expr(
            "min(duration_seconds) FILTER (WHERE slower * 20 <= faster + 1 + slower) AS p95_seconds"
        ),
        F.expr("max(duration_seconds) AS max_seconds"),
    )
