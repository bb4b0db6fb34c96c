"""Built-in data quality checks. Each suite is evaluated in a single pass over the columns it needs."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import QualityGateError
from reelhouse.functions.counts import are_counts_parseable, read_count
from reelhouse.functions.text import is_missing
from reelhouse.operators.history_reads import rank_columns
from reelhouse.operators.keyed import union_by_name
from reelhouse.schemas import RECORD_KEY, REQUIRED_FIELDS, TRACKED_FIELDS

MAX_ID_LENGTH = 20
# The required prefix of `published_at` in core, and its strict UTC format. Neither checks that the date is valid.
_TIMESTAMP_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_UTC_TIMESTAMP_PATTERN = _TIMESTAMP_PREFIX_PATTERN + r"(?:\.\d+)?Z\z"


def check_status_sql(failure_condition: str) -> str:
    """Return a SQL expression that is FAILED if the condition holds and PASSED otherwise."""
    return f"if({failure_condition}, 'FAILED', 'PASSED')"


def validation_failure_conditions() -> dict[str, Column]:
    """Return the conditions under which a raw record fails validation, keyed by check name. They are never null."""
    return {
        **{f"missing_{name}": is_missing(name) for name in REQUIRED_FIELDS},
        **{
            f"negative_{name}": F.zeroifnull(read_count(name)) < 0
            for name in ("view_count", "like_count")
        },
    }


def fails_validation() -> Column:
    """Return a predicate for raw records that match any of the `validation_failure_conditions`."""
    return reduce(operator.or_, validation_failure_conditions().values())


def quarantine_conditions() -> dict[str, Column]:
    """Return the conditions that quarantine a feed record, keyed by reason in alphabetical order."""
    return dict(
        sorted(
            {
                **validation_failure_conditions(),
                "unreadable_count": ~are_counts_parseable(),
            }.items()
        )
    )


def with_quarantine_reasons(records: DataFrame) -> DataFrame:
    """Add `reasons`, the names of all quarantine conditions a record matches. It is empty for valid records."""
    reasons_csv = F.concat_ws(
        ",",
        *[
            F.when(condition, name)
            for name, condition in quarantine_conditions().items()
        ],
    )
    return records.withColumn("reasons", F.array_remove(F.split(reasons_csv, ","), ""))


def _count(faults: Mapping[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("total_records"),
        *[F.count_if(cond).alias(name) for name, cond in faults.items()],
    ]


def _build_suite_results(counts: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Unpivot a single row of failure counts into one row per check, with the check and suite status."""
    stack_args = ", ".join(f"'{name}', {name}" for name in check_names)
    unpivoted = counts.selectExpr(
        f"stack({len(check_names)}, {stack_args}) AS (check_name, bad_rows)",
        "total_records",
        f"{check_status_sql(' + '.join(check_names) + ' > 0')} AS suite_status",
    )
    return unpivoted.selectExpr(
        "check_name",
        "bad_rows",
        "total_records",
        f"{check_status_sql('bad_rows > 0')} AS status",
        "suite_status",
    )


def validation_counts(staging: DataFrame) -> DataFrame:
    """Return one row with `total_records` and the failure counts for each validation check and `unreadable_count`."""
    return staging.agg(*_count(quarantine_conditions())).selectExpr(
        "*", "bigint(total_records = 0) AS not_empty"
    )


def validation_check_names() -> list[str]:
    """Return the names of the checks that staging must pass before a load."""
    return ["not_empty", *validation_failure_conditions()]


def validate_staging(staging: DataFrame) -> DataFrame:
    """Run the validation suite: staging is not empty, required fields are present, views and likes are non-negative."""
    return _build_suite_results(validation_counts(staging), validation_check_names())


def validate_by_channel(staging: DataFrame) -> DataFrame:
    """Return each channel's row count, invalid row count and expected load `status`."""
    counts = staging.groupBy("channel_handle").agg(
        F.count("*").alias("total_records"),
        F.count_if(fails_validation()).alias("bad_rows"),
        F.bool_and(are_counts_parseable()).alias("readable"),
    )
    status = "CASE WHEN bad_rows > 0 THEN 'VALIDATION_FAILED' WHEN readable THEN 'SUCCESS' ELSE 'SAVE_FAILED' END"
    return counts.selectExpr(
        "channel_handle", f"{status} AS status", "total_records", "bad_rows"
    )


def completeness(core: DataFrame, assume_unique_ids: bool = False) -> DataFrame:
    """Run the completeness suite: missing required values and duplicate ids.

    Set `assume_unique_ids` to skip the shuffle if these same rows have already been verified to have unique ids.
    """
    missing_conditions = {
        **{
            f"missing_{name}": is_missing(name)
            for name in ("video_id", "title", "published_at")
        },
        "missing_view_count": F.isnull("view_count"),
    }
    if assume_unique_ids:
        counts = core.agg(
            *_count(missing_conditions), F.expr("0L AS duplicate_video_id")
        )
    else:
        counts = (
            core.groupBy("video_id")
            .agg(*_count(missing_conditions))
            .agg(
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("total_records", *missing_conditions)
                ],
                F.expr("count_if(total_records > 1) AS duplicate_video_id"),
            )
        )
    return _build_suite_results(counts, [*missing_conditions, "duplicate_video_id"])


def consistency(core: DataFrame) -> DataFrame:
    """Run the consistency suite: negative view counts, malformed publication timestamps and negative durations."""
    conditions = {
        "invalid_view_count": F.col("view_count") < 0,
        "invalid_published_at": _has_invalid_format(
            "published_at", _TIMESTAMP_PREFIX_PATTERN
        ),
        "negative_duration": F.col("duration_seconds") < 0,
    }
    return _build_suite_results(core.agg(*_count(conditions)), list(conditions)).drop(
        "total_records"
    )


def require_passed(suite: DataFrame) -> None:
    """Raise `QualityGateError` if any check in the suite failed."""
    failed_checks = sorted(
        row.check_name for row in suite.where("status = 'FAILED'").collect()
    )
    if failed_checks:
        raise QualityGateError(f"failed checks: {', '.join(failed_checks)}")


def _has_invalid_format(column: str, pattern: str) -> Column:
    return ~F.coalesce(F.col(column).rlike(pattern), F.lit(False))


def format_checks(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check id length and strict UTC timestamp format in the deduplicated feed and each stored table."""
    conditions = {
        "video_id_length": ~F.zeroifnull(F.length("video_id")).between(
            1, MAX_ID_LENGTH
        ),
        "published_at_utc": _has_invalid_format("published_at", _UTC_TIMESTAMP_PATTERN),
    }
    flagged_tables = {
        "video_snapshots": feed.withColumns(conditions)
        .select(*RECORD_KEY, *conditions)
        .distinct(),
        **{name: df.withColumns(conditions) for name, df in tables.items()},
    }
    count_exprs = _count({name: F.col(name) for name in conditions})
    return union_by_name(
        *[
            _build_suite_results(df.agg(*count_exprs), list(conditions)).selectExpr(
                f"'{name}' AS table_name",
                "check_name",
                "total_records AS total_rows",
                "bad_rows",
                "status",
            )
            for name, df in flagged_tables.items()
        ]
    )


def duplicate_keys(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each table, with their total and distinct row counts."""
    duplicates = {
        "staging_videos": _find_duplicate_keys(tables["staging_videos"], ["video_id"]),
        "core_videos": _find_duplicate_keys(tables["core_videos"], ["video_id"]),
        "video_history": _find_duplicate_keys(
            tables["video_history"], ["video_id", "valid_from"], "version_id"
        ),
        "video_snapshots": _find_duplicate_keys(
            feed, ["video_id", "extraction_id"], "list_pos"
        ),
    }
    return union_by_name(
        *[df.withColumn("table_name", F.lit(name)) for name, df in duplicates.items()]
    ).select(
        "table_name",
        "video_id",
        "valid_from",
        "extraction_id",
        "n_rows",
        "distinct_rows",
    )


def _find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Count total and distinct rows per duplicate key, comparing by `id_column` if given and by full row otherwise.

    Full rows are wide, so they are filtered to the duplicate keys before being compared.
    """
    columns = [*keys, id_column] if id_column else rows.columns
    if not id_column:
        duplicates = (
            rows.groupBy(F.struct(*keys).alias("_key")).count().where("count > 1")
        )
        rows = rows.withColumn("_key", F.struct(*keys)).join(
            duplicates, "_key", "left_semi"
        )
    per_key = rows.groupBy(*columns).count().groupBy(*keys)
    return per_key.agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("distinct_rows")
    ).where("n_rows > 1")


def reconcile_layers(
    staging: DataFrame, core: DataFrame, history: DataFrame
) -> DataFrame:
    """Report discrepancies between staging, core and history, with one row per video and issue.

    The three tables are unioned and aggregated, which takes one shuffle where two outer joins would take four.
    """
    tracked_values = F.struct(*TRACKED_FIELDS)
    # Only open versions contribute values to the aggregation; closed versions are just counted.
    open_version = F.when(
        F.isnull("valid_to"),
        F.struct(*rank_columns(history), tracked_values.alias("tracked")),
    )
    layers = union_by_name(
        staging.select("video_id", "ingested_at"),
        core.select("video_id", "updated_at", tracked_values.alias("in_core")),
        history.select("video_id", "version_id", open_version.alias("open")),
    )
    videos = (
        layers.where("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("ingested_at", "updated_at", "in_core")
            ],
            F.count("version_id").alias("versions"),
            F.max("open")["tracked"].alias("current"),
        )
    )
    issues = {
        "not_in_core": "ingested_at IS NOT NULL AND in_core IS NULL",
        "not_in_staging": "ingested_at IS NULL AND in_core IS NOT NULL",
        "stale_core": "ingested_at > updated_at",
        "orphan_history": "versions > 0 AND in_core IS NULL",
        "no_open_version": "in_core IS NOT NULL AND current IS NULL",
        "history_differs": "in_core <> current",
    }
    return (
        videos.withColumns(
            {issue: F.expr(condition) for issue, condition in issues.items()}
        )
        .unpivot(["video_id", "versions"], list(issues), "issue", "applies")
        .where("applies")
        .select("video_id", "issue", "versions")
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct video and channel counts, and last write time of each stored table."""
    return union_by_name(
        *[
            df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS n_rows",
                "count(DISTINCT video_id) AS videos",
                "count(DISTINCT channel_handle) AS channels",
                f"max({'ingested_at' if name == 'staging_videos' else 'updated_at'}) AS last_write",
            )
            for name, df in tables.items()
        ]
    )
