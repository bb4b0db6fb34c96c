"""CLI with one subcommand per job, for schedulers. Exits with status 1 on rejected input or a failed quality gate.

Rows are printed untruncated as JSON Lines, or written to a new directory as Parquet with `--output`.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import queries
from reelhouse.errors import QualityGateError, ReelhouseError
from reelhouse.functions.timestamps import instant
from reelhouse.operators import archive, catalogue, checks, monitoring, quota
from reelhouse.operators.paging import SCHEDULE_DEFAULT_VIDEOS
from reelhouse.plans import (
    backfill,
    daily,
    export,
    gated,
    history,
    ingest,
    loads,
    quality,
    refresh,
    reporting,
    service,
    transform,
)
from reelhouse.plans.archive import LOG_RETENTION_DAYS, Archive
from reelhouse.schemas import JSON_OPTIONS
from reelhouse.scratch import scratch_scope
from reelhouse.session import (
    build_session,
    run_in_parallel,
    local_session,
    create_local_df,
)
from reelhouse.sources import api
from reelhouse.sources.inputs import input_path, read_fetches, read_input
from reelhouse.sources.snapshot_files import read_bundles, read_loose_files
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.loads import CoreStream, HistoryStream, StagingStream
from reelhouse.streaming.monitors import FreshnessGaps, QualityWindows, QuotaAlerts

log = logging.getLogger("reelhouse")

STREAMS = {
    job.name: job
    for job in (
        StagingStream,
        CoreStream,
        HistoryStream,
        QualityWindows,
        QuotaAlerts,
        FreshnessGaps,
    )
}


def _utc(text: str) -> datetime:
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


# A command's options are derived from its function's parameter names. Options with no default are required.
OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "inputs": {"help": "folder of input tables"},
    "files": {"help": "landed snapshot files: a bundle or a folder of bundles"},
    "loose": {
        "action": "store_true",
        "help": "the files are loose JSON files, not bundles",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed file instead of setting it aside",
    },
    "run_time": {
        "type": _utc,
        "default": "now",
        "help": "UTC time of the run; give the same again to restart it",
    },
    "since": {"type": _utc, "help": "UTC time from which landings count as new"},
    "moment": {"type": _utc, "help": "UTC time to go back to"},
    "day": {"type": date.fromisoformat, "help": "only this UTC day"},
    "count": {"type": int, "help": "number of videos to show"},
    "videos": {"type": int, "help": "number of videos that a fetch would want"},
    "account": {"type": int, "help": "the API account that would pay"},
    "handles": {"nargs": "+", "help": "channel handles, in any case"},
    "keep_versions": {
        "type": int,
        "help": "how many of each table's last versions must stay readable",
    },
    "run_id": {"help": "name shared by all attempts of this run"},
    "channel": {"help": "only this channel handle"},
    "max_videos": {
        "type": int,
        "help": "videos per snapshot, instead of what each request wants",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day of landings to apply"},
    "last_day": {"type": date.fromisoformat, "help": "last day of landings to apply"},
    "days_to_keep": {
        "type": int,
        "help": "age in days beyond which a daily log expires",
    },
    "clean": {
        "action": "store_true",
        "help": "leave out the rows that would stop the load",
    },
    "api_url": {"help": "base address of the API"},
    "output": {"help": "new folder to write the result to"},
    "name": {
        "choices": sorted(queries.discover_queries()),
        "metavar": "NAME",
        "help": "a name from `list-queries`",
    },
    "job": {"choices": sorted(STREAMS), "help": "the streaming job"},
    "inbox": {"help": "folder in which the stream's files appear"},
    "every": {
        "help": "keep running with this interval, such as '1 minute', instead of stopping when up to date"
    },
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register `run_some_job` as the command `some-job`."""
    COMMANDS[function.__name__.removeprefix("run_").replace("_", "-")] = function
    return function


def _read_input_table(warehouse: Warehouse, inputs: str, table_name: str) -> DataFrame:
    return read_input(warehouse.spark, inputs, table_name)


def _read_landing_files(warehouse: Warehouse, files: str, loose: bool) -> DataFrame:
    return (read_loose_files if loose else read_bundles)(warehouse.spark, files)


@command
def run_init(warehouse: Warehouse, inputs: str) -> None:
    """Initialize a warehouse from existing staging, core and history tables without copying them."""
    warehouse.adopt(inputs)


@command
def run_fetch(spark: SparkSession, inputs: str, api_url: str, output: str) -> DataFrame:
    """Fetch the requested channels from the API into a new directory of input tables."""
    requests = read_input(spark, inputs, "fetch_requests")
    api_calls = read_input(spark, inputs, "api_calls")
    fetch_result = api.fetch_channels(requests, api_calls, api.HttpTransport(api_url))
    for table_name, df in fetch_result.tables().items():
        df.write.parquet(input_path(output, table_name))
    return fetch_result.outcomes().groupBy("status").count()


@command
def run_extract(
    warehouse: Warehouse,
    inputs: str,
    channel: str | None = None,
    max_videos: int | None = None,
) -> DataFrame:
    """Extract JSON snapshots from the pages and responses of scheduled requests into the `landing` table."""
    outcomes = ingest.extract_snapshots(
        warehouse, *read_fetches(warehouse.spark, inputs), channel, max_videos
    )
    return outcomes.groupBy("status").count()


@command
def run_ingest(warehouse: Warehouse, inputs: str) -> dict:
    """Extract the scheduled snapshots and load them into staging."""
    return ingest.ingest(warehouse, *read_fetches(warehouse.spark, inputs)).counts


@command
def run_load_files(
    warehouse: Warehouse, files: str, loose: bool = False, strict: bool = False
) -> dict:
    """Merge snapshot files into staging."""
    return loads.load_files(
        warehouse, _read_landing_files(warehouse, files, loose), strict=strict
    ).counts


@command
def run_load_feed(warehouse: Warehouse, inputs: str) -> dict:
    """Merge the feed into staging."""
    return loads.load_feed(
        warehouse, _read_input_table(warehouse, inputs, "video_snapshots")
    ).counts


@command
def run_transform_files(
    warehouse: Warehouse, files: str, loose: bool = False
) -> DataFrame:
    """Standardize snapshot files at the document level and write them to the `processed_files` table."""
    return (
        transform.transform_files(
            warehouse, _read_landing_files(warehouse, files, loose)
        )
        .groupBy("status")
        .count()
    )


@command
def run_validate(warehouse: Warehouse) -> None:
    """Fail unless staging passes validation."""
    checks.require_passed(checks.validate_staging(warehouse.staging.read()))


@command
def run_refresh(
    warehouse: Warehouse, run_time: datetime, run_id: str | None = None
) -> dict:
    """Refresh core and history from staging."""
    result = refresh.refresh(warehouse, run_time, run_id)
    return {
        "core": result.core.counts,
        "history": result.history.counts,
        "rejected": result.rejected.count(),
    }


@command
def run_guarded_refresh(
    warehouse: Warehouse, inputs: str, run_time: datetime
) -> DataFrame:
    """Refresh core, rolling back if the new table fails a standard quality rule."""
    report = refresh.guarded_core_refresh(
        warehouse, _read_input_table(warehouse, inputs, "quality_rules"), run_time
    )
    if failures := refresh.format_rule_failures(report):
        raise QualityGateError(f"rolled back: {failures}")
    return report


@command
def run_gated_load(
    warehouse: Warehouse, run_time: datetime, clean: bool = False
) -> DataFrame:
    """Load staging into core only if the entire batch passes validation."""
    report = gated.gated_load(
        warehouse,
        run_time,
        gated.filter_loadable_rows(warehouse.staging.read()) if clean else None,
    )
    outcome = report.first()
    if outcome.alert:
        raise QualityGateError(f"{outcome.status} {outcome.failed_checks}")
    return report


@command
def run_gated_load_by_channel(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Load each channel into core only if all of its staging rows pass validation."""
    return gated.gated_load_by_channel(warehouse, run_time).groupBy("status").count()


@command
def run_quality(warehouse: Warehouse, inputs: str, run_time: datetime) -> DataFrame:
    """Run the data quality suites and save the report."""
    return quality.quality_report(
        warehouse, _read_input_table(warehouse, inputs, "quality_rules"), run_time
    )


@command
def run_daily(
    warehouse: Warehouse,
    inputs: str,
    files: str,
    run_time: datetime,
    loose: bool = False,
) -> DataFrame:
    """Run the file load, refresh and quality checks as one restartable pipeline."""
    rules = _read_input_table(warehouse, inputs, "quality_rules")
    return daily.run_daily_pipeline(
        warehouse, _read_landing_files(warehouse, files, loose), rules, run_time
    )


@command
def run_backfill(
    warehouse: Warehouse, inputs: str, last_day: date, first_day: date = date.min
) -> dict:
    """Backfill a range of completed landing days from the feed, as if each day had been loaded and refreshed."""
    days = backfill.backfill(
        warehouse,
        _read_input_table(warehouse, inputs, "video_snapshots"),
        first_day,
        last_day,
    )
    return {"days": [day.isoformat() for day in days]}


@command
def run_answer_requests(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Serve a batch of on-demand requests, then archive and store the results."""
    fetches = read_fetches(warehouse.spark, inputs)
    api_calls = _read_input_table(warehouse, inputs, "api_calls")
    return (
        service.serve_requests(warehouse, *fetches, api_calls)
        .groupBy("http_status")
        .count()
    )


@command
def run_store_results(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Store service results in the raw, core and history tables."""
    results = _read_input_table(warehouse, inputs, "service_extractions")
    return service.store_results(warehouse, results).groupBy("status").count()


@command
def run_archive(warehouse: Warehouse, inputs: str) -> None:
    """Add service results to the archive."""
    Archive(warehouse).save(_read_input_table(warehouse, inputs, "service_extractions"))


@command
def run_expire_logs(
    warehouse: Warehouse, run_time: datetime, days_to_keep: int = LOG_RETENTION_DAYS
) -> DataFrame:
    """Expire daily archive logs past the retention period and list the reclaimable log directories."""
    archive_store = Archive(warehouse)
    archive_store.expire_logs(run_time, days_to_keep)
    return (
        warehouse.reclaimable()
        .where(F.col("folder").startswith(f"{archive_store.log.path}/"))
        .orderBy("part")
    )


@command
def run_repair_history(warehouse: Warehouse) -> DataFrame:
    """Compact the history table and restore contiguous validity intervals."""
    return history.repair_history(warehouse).selectExpr(
        "count(*) AS versions",
        "sum(absorbed) AS absorbed",
        "count_if(end_changed) AS ends_changed",
    )


@command
def run_rebuild_history(warehouse: Warehouse, inputs: str) -> dict:
    """Rebuild the `event_history` table from the full feed in event-time order."""
    return {
        "versions": history.rebuild_history(
            warehouse, _read_input_table(warehouse, inputs, "video_snapshots")
        ).count()
    }


@command
def run_correct_history(
    warehouse: Warehouse, inputs: str, since: datetime
) -> DataFrame:
    """Merge records that landed at or after the given timestamp into `event_history` by event time."""
    feed = _read_input_table(warehouse, inputs, "video_snapshots")
    changes = history.correct_history(
        warehouse, feed, feed.where(feed.landed_at >= instant(since))
    )
    return changes.groupBy("change").count()


@command
def run_restore_core(warehouse: Warehouse, moment: datetime) -> dict:
    """Restore core to a point in time from the history table."""
    return {"videos": history.restore_core(warehouse, moment).count()}


@command
def run_export_staging(warehouse: Warehouse, output: str, run_time: datetime) -> None:
    """Export staging as snapshot files that `load-files` can read."""
    ingest.export_staging(warehouse, output, run_time)


@command
def run_export_catalogue(warehouse: Warehouse, output: str) -> dict:
    """Export core as CSV under the output directory, replacing any previous export, and print its location."""
    return {"files": export.export_catalogue(warehouse.core.read(), output)}


@command
def run_screen_feed(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Split the feed into accepted and quarantined records."""
    return (
        gated.screen_feed(
            warehouse, _read_input_table(warehouse, inputs, "video_snapshots")
        )
        .groupBy("reasons")
        .count()
    )


@command
def run_update_reports(warehouse: Warehouse, inputs: str) -> None:
    """Update the quota ledger, run reports, task alerts and coverage sketches from a batch of logs and feed records."""
    task_runs = _read_input_table(warehouse, inputs, "task_runs")
    run_in_parallel(
        warehouse.spark,
        lambda: reporting.update_quota_ledger(
            warehouse, _read_input_table(warehouse, inputs, "api_calls")
        ),
        lambda: reporting.update_run_reports(warehouse, task_runs),
        lambda: reporting.raise_task_alerts(warehouse, task_runs),
        lambda: reporting.update_coverage_sketches(
            warehouse, _read_input_table(warehouse, inputs, "video_snapshots")
        ),
    )


@command
def run_show_tables(warehouse: Warehouse) -> DataFrame:
    """Show the size and last write time of staging, core and history."""
    return checks.table_sizes(warehouse.read_stored())


@command
def run_show_videos(warehouse: Warehouse, channel: str, count: int = 10) -> DataFrame:
    """Show a channel's most recently created core rows."""
    return catalogue.recent_videos(warehouse.core.read(), count, channel).orderBy(
        "recency_rank"
    )


@command
def run_show_archive(
    warehouse: Warehouse, channel: str | None = None, day: date | None = None
) -> DataFrame:
    """List archived files by channel (takes precedence) or day, newest first. With neither, show archive totals."""
    archive_store = Archive(warehouse)
    if channel is not None:
        return archive_store.channel_listing(channel).orderBy("newest_rank")
    if day is not None:
        return archive_store.daily_listing(day).orderBy("day_rank")
    return archive.statistics(archive_store.index.read()).orderBy(
        ["scope", "name"], ascending=[False, True]
    )


@command
def run_show_quota(spark: SparkSession, inputs: str, run_time: datetime) -> DataFrame:
    """Show the remaining quota per account, lowest first."""
    return monitoring.quota_status(
        read_input(spark, inputs, "api_calls"), run_time
    ).orderBy("remaining", "account_id")


@command
def run_show_manifest(warehouse: Warehouse, handles: list[str]) -> DataFrame:
    """Show the archived manifests of the given channels, each with its summary and last 50 extractions."""
    handles_df = create_local_df(
        warehouse.spark,
        [{"asked_handle": handle} for handle in handles],
        "asked_handle string",
    )
    return Archive(warehouse).look_up(handles_df).orderBy("asked_handle")


@command
def run_show_cost(
    spark: SparkSession,
    inputs: str,
    account: int,
    run_time: datetime,
    videos: int = SCHEDULE_DEFAULT_VIDEOS,
) -> DataFrame:
    """Estimate the quota cost of a video fetch and whether the account has enough quota. No usage is recorded."""
    plan = create_local_df(
        spark,
        [{"account_id": account, "videos": videos}],
        "account_id bigint, videos bigint",
    )
    return quota.estimate_plan_costs(
        plan, read_input(spark, inputs, "api_calls"), run_time
    )


@command
def run_show_reclaimable(warehouse: Warehouse, keep_versions: int = 1) -> DataFrame:
    """List directories no longer needed by any table, largest first. Run only while no job is writing."""
    return warehouse.reclaimable(keep_versions).orderBy(F.desc("bytes"), "folder")


@command
def run_stream(
    warehouse: Warehouse,
    job: str,
    inbox: str,
    every: str | None = None,
    loose: bool = False,
) -> None:
    """Run a streaming job on files arriving in a directory."""
    stream = STREAMS[job](warehouse)
    if loose and not isinstance(stream, StagingStream):
        raise ReelhouseError(f"only {StagingStream.name} reads loose JSON files")
    stream.start(
        stream.watch_loose_files(inbox) if loose else stream.watch(inbox), every=every
    ).awaitTermination()


@command
def run_query(spark: SparkSession, name: str, inputs: str) -> DataFrame:
    """Run a predefined query."""
    return queries.discover_queries()[name](spark, inputs)


@command
def run_list_queries() -> dict:
    """List the predefined queries."""
    return {
        name: " ".join(query.__doc__.split())
        for name, query in queries.discover_queries().items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reelhouse", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        signature = inspect.signature(handler)
        parameters = signature.parameters
        if signature.return_annotation is DataFrame and "output" not in parameters:
            subparser.add_argument(
                "--output",
                dest="result_folder",
                help="new folder to write the rows to, as Parquet",
            )
        for parameter in (
            parameter for parameter in parameters.values() if parameter.name != "spark"
        ):
            option = {"default": parameter.default, **OPTIONS[parameter.name]}
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, required=option["default"] is parameter.empty, **option
            )
        if "warehouse" in parameters:
            subparser.add_argument(
                "--location",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "FOLDER"),
                help="keep a table outside the warehouse's root folder",
            )
            subparser.add_argument(
                "--bucketed",
                action=argparse.BooleanOptionalAction,
                help="write staging and core bucketed by video; by default they are on a cluster",
            )
    return parser


def _output_result(
    result: DataFrame | dict | None, output_dir: str | None = None
) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    elif isinstance(result, DataFrame):
        for (line,) in result.select(
            F.to_json(F.struct("*"), JSON_OPTIONS)
        ).toLocalIterator():
            print(line)
    elif result is not None:
        print(json.dumps(result, indent=2))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result, and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    handler = COMMANDS[args["command"]]
    parameters = inspect.signature(handler).parameters
    if not parameters:
        _output_result(handler())
        return 0
    spark = args["spark"] = (
        SparkSession.getActiveSession()
        or (local_session if args["local"] else build_session)()
    )
    if "warehouse" in parameters:
        args["warehouse"] = Warehouse(
            spark, args["warehouse"], dict(args["location"]), args["bucketed"]
        )
    try:
        with scratch_scope(spark):
            _output_result(
                handler(**{name: args[name] for name in parameters}),
                args.get("result_folder"),
            )
    except (ReelhouseError, FileNotFoundError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
