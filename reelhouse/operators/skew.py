"""Data skew detection: find hot keys that have too many rows for one task.

Row counts per key are estimated from a small sample of the key columns. The estimate only selects which of two exact
plans processes a key's rows, so it can affect performance but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.keyed import semi_join, anti_join
from reelhouse.session import shuffle_partitions, create_local_df, required_task_count

HOT_KEY_SETTING = "spark.reelhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# A key that exceeds the configured threshold by this factor is hot even if it is a small share of the table.
_ALWAYS_HOT_FACTOR = 50
_SAMPLES_PER_HOT_KEY = 100
# Caps the broadcast size. Any key outside the top MAX_HOT_KEYS holds less than 0.01 percent of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The `values` of up to `MAX_HOT_KEYS` hot keys, with one column per key column. Falsy if there are none.

    `all_rows` is the estimated row count across all keys. It is 0 if the input is small or was not sampled.
    """

    values: DataFrame | None = None
    all_rows: float = 0

    def __bool__(self) -> bool:
        return self.values is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` by key into (non-hot, hot). The hot keys are broadcast, so neither side is shuffled."""
        values = F.broadcast(self.values)
        keys = self.values.columns
        return anti_join(rows, values, keys), semi_join(rows, values, keys)


NO_HOT_KEYS = HotKeys()


def hot_key_rows(spark: SparkSession) -> int:
    """Return the configured row count threshold at or below which a key is never split."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> HotKeys:
    """Find keys whose estimated row count exceeds `above` or, by default, one task's share of all rows."""
    spark = rows.sparkSession
    threshold = above or hot_key_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample = rows.select(F.struct(*keys).alias("key")).sample(fraction, seed=0)
    key_sizes = (
        sample.rollup("key")
        .agg((F.count("*") / fraction).alias("size"))
        .where(F.col("size") > threshold)
    )
    # The rollup adds a grand total under a null key. No key exceeds it, so the first row's size is the total.
    top_keys = key_sizes.orderBy(F.desc("size")).take(MAX_HOT_KEYS + 1)
    total_rows = top_keys[0].size if top_keys else 0
    if not above:
        rows_per_task = total_rows / max(
            shuffle_partitions(spark), required_task_count(spark, total_rows)
        )
        threshold = min(max(rows_per_task, threshold), threshold * _ALWAYS_HOT_FACTOR)
    hot_keys = [
        row.key.asDict()
        for row in top_keys
        if row.key is not None and row.size > threshold
    ]
    return HotKeys(
        (
            create_local_df(spark, hot_keys, rows.select(*keys).schema)
            if hot_keys
            else None
        ),
        total_rows,
    )
