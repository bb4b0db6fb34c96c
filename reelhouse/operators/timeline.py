"""Per-key window functions (lag, lead, running totals, row numbers) that stay parallel under data skew.

A standard window sends all rows of a key to one task, which is how `Timeline` handles non-skewed keys. Rows of hot keys
are instead range-partitioned into blocks of consecutive rows. The window runs within each block, and a second, small
window over one summary row per block carries values across block boundaries. Both paths give the same result.
The task count scales with the row count to bound the amount of data each task sorts.

    changes_df = (
        Timeline.of(readings_df, ["video_id"], ["read_at"])
        .add(views_before=previous("views"))
        .where("NOT views <=> views_before")
        .add(change_no=row_number())
        .rows
    )
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.text import as_column
from reelhouse.operators.keyed import null_safe_join, deduplicate_by_key
from reelhouse.operators.skew import HotKeys, find_hot_keys
from reelhouse.scratch import materialize
from reelhouse.session import shuffle_partitions, required_task_count

# Blocks are hash-partitioned across tasks; several blocks per task even out the load from hash collisions.
_BLOCKS_PER_TASK = 8
# Limits the size of the broadcast summaries. Each hot key and each range partition boundary can add one more block.
_MAX_BLOCKS = 16_000


@dataclass(frozen=True)
class WindowFunction:
    """A per-key window function that can be evaluated block by block.

    Attributes:
        value: The input expression for each row.
        over: Evaluates the function over the other rows of a window. Also applied to block summaries.
        summarize: The aggregate that reduces a block to one value. Defaults to the block's non-null value nearest
            to the rows being evaluated.
        merge: Combines the within-block result with the result from the other blocks.
        finish: Converts the intermediate result to the output value.
        looks_ahead: Whether `over` reads following rows instead of preceding ones.
        descending: Whether the timeline's sort order is reversed.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column] | None = None
    merge: Callable[[Column, Column], Column] = F.coalesce
    finish: Callable[[Column], Column] = as_column
    looks_ahead: bool = False
    descending: bool = False

    def backward(self) -> WindowFunction:
        """Return this function with the sort order reversed, so that later rows are treated as preceding rows."""
        return replace(self, descending=True)

    def gather(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply `over` to `value` using a window with the given partitioning and ordering."""
        direction = F.desc if self.descending else F.asc
        return self.over(
            value, Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        )

    def block_summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression that reduces a block to its summary value."""
        if self.summarize:
            return self.summarize(self.value)
        pick_nearest = F.max_by if self.looks_ahead == self.descending else F.min_by
        return pick_nearest(
            self.value, F.when(self.value.isNotNull(), F.struct(*order_by))
        )


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def previous(value: Column | str) -> WindowFunction:
    """Return the previous row's value (lag), or null for a key's first row.

    The value is wrapped in a struct internally to distinguish a null value from a missing previous row.
    """
    return WindowFunction(
        value=F.struct(as_column(value).alias("value")),
        over=lambda wrapped, window: F.lag(wrapped).over(window),
        finish=lambda wrapped: wrapped["value"],
    )


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value, or null for a key's last row. Unlike `backward`, this needs no second sort."""
    return replace(
        previous(value),
        over=lambda wrapped, window: F.lead(wrapped).over(window),
        looks_ahead=True,
    )


def last_known_before(value: Column | str) -> WindowFunction:
    """Return the last non-null value in the preceding rows."""
    return WindowFunction(
        as_column(value),
        _over_preceding_rows(lambda col: F.last(col, ignorenulls=True)),
    )


def max_before(value: Column | str) -> WindowFunction:
    """Return the maximum value in the preceding rows."""
    return WindowFunction(
        as_column(value), _over_preceding_rows(F.max), summarize=F.max, merge=F.greatest
    )


def sum_before(value: Column | str) -> WindowFunction:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return WindowFunction(
        value=as_column(value),
        over=_over_preceding_rows(F.sum),
        summarize=F.sum,
        merge=lambda within_block, cross_block: F.zeroifnull(within_block)
        + F.zeroifnull(cross_block),
        finish=F.zeroifnull,
    )


def row_number(first: int = 1) -> WindowFunction:
    """Return the row number within each key, starting at `first`."""
    return replace(
        sum_before(F.lit(1)),
        finish=lambda offset: (F.zeroifnull(offset) + first).cast("int"),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. For non-skewed keys, all steps chained on one timeline share a single shuffle."""

    _keys: Sequence[str]
    _order: Sequence[str]
    _ordinary: DataFrame
    _blocks: DataFrame | None = None
    _tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        hot: HotKeys | None = None,
        drop_copies: bool = False,
    ) -> Timeline:
        """Build a timeline partitioned by `keys` and sorted by `order_by`, ascending with nulls first.

        The ordering must be unique within a key, unless tied rows are duplicates and `drop_copies` is set. Pass `hot`
        if the hot keys are already known or are cheaper to detect upstream.
        """
        if hot is None:
            hot = find_hot_keys(df, keys)
        blocks_df = None
        num_tasks = _task_count(df.sparkSession, hot.all_rows)
        if hot:
            df, hot_df = hot.split(df)
            sort_key = [*keys, *order_by]
            blocks_df = _assign_range_blocks(
                deduplicate_by_key(hot_df, sort_key) if drop_copies else hot_df,
                sort_key,
                num_tasks,
            )
        df = df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)
        return cls(
            keys,
            order_by,
            _drop_ties(df, keys, order_by) if drop_copies else df,
            blocks_df,
            num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, including all added columns."""
        if self._blocks is None:
            return self._ordinary
        return self._ordinary.unionByName(self._blocks.drop("_block"))

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows; subsequent steps see only those that match."""
        return self._map(lambda df: df.where(condition))

    def derive(self, **columns: Column) -> Timeline:
        """Add columns computed from the current row only."""
        return self._map(lambda df: df.withColumns(columns))

    def add(self, **functions: WindowFunction) -> Timeline:
        """Add columns computed by window functions over each key."""
        non_skewed_df = self._ordinary.withColumns(
            {
                name: function.finish(
                    function.gather(function.value, self._keys, self._order)
                )
                for name, function in functions.items()
            }
        )
        blocks_df = None if self._blocks is None else self._add_to_blocks(functions)
        return replace(self, _ordinary=non_skewed_df, _blocks=blocks_df)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        blocks_df = None if self._blocks is None else transform(self._blocks)
        return replace(self, _ordinary=transform(self._ordinary), _blocks=blocks_df)

    def _add_to_blocks(self, functions: Mapping[str, WindowFunction]) -> DataFrame:
        block_key = [*self._keys, "_block"]
        partitioned_df = (
            self._blocks.repartition(self._tasks, *block_key)
            if self._tasks
            else self._blocks
        )
        partial_df = partitioned_df.withColumns(
            {
                name: function.gather(function.value, block_key, self._order)
                for name, function in functions.items()
            }
        )
        summaries_df = self._blocks.groupBy(block_key).agg(
            *[
                function.block_summary(self._order).alias(name)
                for name, function in functions.items()
            ]
        )
        cross_block_cols = [
            function.gather(F.col(name), self._keys, ["_block"]).alias(name)
            for name, function in functions.items()
        ]
        cross_block_df = materialize(
            summaries_df.select(
                *block_key, F.struct(*cross_block_cols).alias("_outside")
            )
        )
        merged_cols = {
            name: function.finish(function.merge(F.col(name), F.col("_outside")[name]))
            for name, function in functions.items()
        }
        return (
            null_safe_join(partial_df, F.broadcast(cross_block_df), block_key, "left")
            .withColumns(merged_cols)
            .drop("_outside")
        )


def _task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count for `row_count` rows, or None if there are few enough to let Spark coalesce partitions."""
    required = required_task_count(spark, row_count)
    configured = shuffle_partitions(spark)
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def _assign_range_blocks(
    df: DataFrame, order_by: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Add a `_block` id that is non-decreasing in the sort order.

    Spark resamples range boundaries on every action, so row ids are materialized to keep later steps consistent.
    """
    partitioned_df = (
        df.repartitionByRange(num_tasks, *order_by)
        if num_tasks
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    )
    num_blocks = min(
        _BLOCKS_PER_TASK * (num_tasks or shuffle_partitions(df.sparkSession)),
        _MAX_BLOCKS,
    )
    rows_per_block = max(2, math.ceil(indexed_df.count() / num_blocks))
    return indexed_df.withColumn(
        "_block", F.expr(f"_row_id div {rows_per_block}")
    ).drop("_row_id")


def _drop_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by dropping rows that tie with the previous row. Shares a sort with the timeline's other windows."""
    sort_key = F.struct(*order_by)
    is_duplicate = F.equal_null(
        F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by)), sort_key
    )
    return df.withColumn("_ties", is_duplicate).where("NOT _ties").drop("_ties")
