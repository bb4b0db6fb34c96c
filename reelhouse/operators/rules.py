"""Data quality rules declared as rows of a table, so that adding a rule needs no code change.

Regardless of the number of rules, each table is scanned once for all its counts, plus one aggregation for each column
checked for duplicates or against multiple minimums. Only the distinct measures are collected to the driver, and the
table schemas limit those to a few dozen. Their values are then joined back to the rules.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelhouse.operators.keyed import null_safe_join, union_by_name
from reelhouse.operators.timeline import Timeline, sum_before
from reelhouse.session import run_in_parallel, create_local_df

_COMPARATORS = ("=", "<", "<=", ">", ">=")
_OBSERVED_SCHEMA = "table_name string, metric string, measured_column string, minimum bigint, observed bigint"


class _Measure(NamedTuple):
    """A metric to compute on a table. Rules that differ only in `valid_min` share one, which spans their minimums."""

    table_name: str
    metric: str
    measured_column: str | None
    minimum: int | None
    highest_minimum: int | None


def evaluate_rules(
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    unique_id_tables: Collection[str] = (),
) -> DataFrame:
    """Return each rule with its `observed` value and `status`. An invalid rule gets ERROR without affecting the others.

    `unique_id_tables` names the tables whose current files are already known to have no duplicate `video_id`.
    """
    normalized = rules.withColumns(
        {
            "measured_column": F.expr("if(metric = 'row_count', NULL, column_name)"),
            "minimum": F.expr("if(metric = 'invalid_count', valid_min, NULL)"),
        }
    )
    ranges = (
        normalized.where(_is_measurable(tables))
        .groupBy(*_Measure._fields[:3])
        .agg(F.min("minimum"), F.max("minimum"))
    )
    observed = _compute_measures(
        [_Measure(*row) for row in ranges.collect()], tables, unique_id_tables
    )
    observed_rows = [
        {**measure._asdict(), "observed": value} for measure, value in observed.items()
    ]
    observed_df = union_by_name(
        create_local_df(rules.sparkSession, observed_rows, _OBSERVED_SCHEMA),
        *(
            _count_below_higher_minimums(
                normalized, tables[measure.table_name], measure, value
            )
            for measure, value in observed.items()
            if measure.minimum != measure.highest_minimum
        ),
    )
    when_clauses = " ".join(
        f"WHEN '{comparator}' THEN observed {comparator} threshold"
        for comparator in _COMPARATORS
    )
    measured = null_safe_join(normalized, observed_df, _Measure._fields[:4], "left")
    return measured.withColumn(
        "holds", F.expr(f"CASE comparator {when_clauses} END")
    ).selectExpr(
        "rule_id",
        "suite",
        "table_name",
        "metric",
        "column_name",
        "if(holds IS NULL, NULL, observed) AS observed",
        "CASE WHEN holds THEN 'PASSED' WHEN NOT holds THEN 'FAILED' ELSE 'ERROR' END AS status",
    )


def _is_measurable(tables: Mapping[str, DataFrame]) -> Column:
    """Return a predicate for rules whose table, metric and column exist and are compatible."""
    predicate = F.lit(False)
    for name, rows in tables.items():
        integer_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        predicate |= (F.col("table_name") == name) & (
            F.expr("metric = 'row_count'")
            | F.expr("metric IN ('missing_count', 'duplicate_count')")
            & F.col("column_name").isin(rows.columns)
            | F.expr("minimum IS NOT NULL") & F.col("column_name").isin(integer_columns)
        )
    return predicate


def _compute_measures(
    measures: list[_Measure],
    tables: Mapping[str, DataFrame],
    unique_id_tables: Collection[str],
) -> dict[_Measure, int]:
    jobs, measures_by_table = [], defaultdict(list)
    for measure in measures:
        if measure.metric != "duplicate_count":
            measures_by_table[measure.table_name].append(measure)
        elif (
            measure.measured_column != "video_id"
            or measure.table_name not in unique_id_tables
        ):
            jobs.append(partial(_count_duplicates, tables[measure.table_name], measure))
    jobs += [
        partial(_count_rows, tables[table], table_measures)
        for table, table_measures in measures_by_table.items()
    ]
    observed = dict.fromkeys(measures, 0)
    for values in run_in_parallel(next(iter(tables.values())).sparkSession, *jobs):
        observed |= values
    return observed


def _count_rows(rows: DataFrame, measures: list[_Measure]) -> dict[_Measure, int]:
    return dict(
        zip(
            measures,
            rows.agg(
                *[F.count_if(_measure_predicate(measure)) for measure in measures]
            ).first(),
        )
    )


def _measure_predicate(measure: _Measure) -> Column:
    if measure.metric == "row_count":
        return F.lit(True)
    if measure.metric == "missing_count":
        return F.isnull(measure.measured_column)
    return F.col(measure.measured_column) < measure.minimum


def _count_duplicates(rows: DataFrame, measure: _Measure) -> dict[_Measure, int]:
    values = rows.select(F.col(measure.measured_column).alias("value")).where(
        "value IS NOT NULL"
    )
    return {measure: values.groupBy("value").count().where("count > 1").count()}


def _count_below_higher_minimums(
    rules: DataFrame, rows: DataFrame, measure: _Measure, below_lowest: int
) -> DataFrame:
    """Count the rows below each minimum but the lowest, using a running sum over value counts unioned with the minimums."""
    table, metric, column, lowest, highest = measure
    matching_rules = rules.where(
        (rules.table_name == table)
        & (rules.metric == metric)
        & (rules.measured_column == column)
    )
    minimums = (
        matching_rules.where(matching_rules.minimum > lowest)
        .select(*_Measure._fields[:4])
        .distinct()
    )
    values = rows.select(
        F.lit(column).alias("measured_column"),
        F.col(column).cast("bigint").alias("minimum"),
    )
    value_counts = (
        values.where(values.minimum.between(lowest, highest))
        .groupBy(*values.columns)
        .count()
    )
    # A minimum has a null `count` and nulls sort first, so values equal to it are excluded from its running sum.
    timeline = Timeline.of(
        union_by_name(minimums, value_counts), ["measured_column"], ["minimum", "count"]
    )
    cumulative_counts = timeline.add(below=sum_before("count")).rows.where(
        "count IS NULL"
    )
    return cumulative_counts.selectExpr(
        *minimums.columns, f"below + {below_lowest} AS observed"
    )
