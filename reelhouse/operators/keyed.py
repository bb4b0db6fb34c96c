"""Rank, deduplicate and join rows by key. All key comparisons are null-safe.

The ranking helpers filter on the rank directly after the window, so Spark limits each group within every input
partition before the shuffle (`WindowGroupLimit`). A hot key shuffles only a few rows per partition.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with their 1-based rank in `rank_col`."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order_by`, treating nulls as oldest."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Cheaper than `distinct` for wide rows because only the keys are compared."""
    return latest(df, keys, keys[:1])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have a matching key in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have no matching key in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target`, replacing all target rows that have a matching key."""
    return anti_join(target, updates, keys).unionByName(updates)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
