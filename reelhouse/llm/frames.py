"""DataFrame helpers shared by the operators. They keep tasks balanced under heavy key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import readable
from reelhouse.operators.keyed import null_safe_join, top_n_per_key
from reelhouse.scratch import materialize, new_scratch_path, scratch_scope
from reelhouse.session import temporary_settings

# A narrow DataFrame (a few numbers per row) is broadcast only if its measured row count is within this limit.
BROADCAST_ROWS = 500_000

_NUM_SALTS = 64
# Up to this rank, Spark applies a window group limit in each input partition before the shuffle.
_CHEAP_RANKS = 1000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch space and clean up the shuffle files used to compute them."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `store`, but also return the aggregate `metrics` observed during the write."""
    observation = Observation()
    materialized_df = store(rows.observe(observation, *_alias_columns(metrics)))
    return materialized_df, observation.get


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small. Otherwise a join shuffles as usual."""
    materialized_df, metrics = materialize_with_metrics(rows, written=F.count("*"))
    return (
        F.broadcast(materialized_df)
        if metrics["written"] <= BROADCAST_ROWS
        else materialized_df
    )


def salts_in_use(salt_cols: Sequence[str]) -> Column:
    """Return an aggregate for `join_salted`: a bitmask of which of the 64 salts a group uses when salted by `salt_cols`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_cols))
    ).alias("_salts")


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Join rows to their groups on salted keys. Each group row is replicated only for the salts it uses."""
    used_salts = F.expr(f"""if(
        _salts > 0 AND bit_count(_salts) = 1,
        array(bit_count(_salts - 1)),
        filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))""")
    salted_groups = groups.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return null_safe_join(
        rows.withColumn("_salt", _salt(salt_cols)), salted_groups, [*keys, "_salt"]
    ).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    `salt_cols` names columns that vary within a group. Rows whose group fails `having` are dropped.
    """
    groups = (
        rows.groupBy(*keys)
        .agg(salts_in_use(salt_cols), *_alias_columns(aggregates))
        .where(having)
    )
    return join_salted(rows, groups, keys, salt_cols)


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number per key as the column `rank`, ordered by `block` and then by `order`.

    A task sorts only one block of a key at a time, and each block's offset comes from the preceding blocks' row
    counts. The optional `lookup_df`, with one row per key, is also joined block by block.
    """
    # A single struct key lets the join and the window share a shuffle, even when a key is null.
    keyed_df = rows.withColumn("_part", F.struct(*keys, block.alias("_block")))
    counts_df = keyed_df.groupBy("_part").count().select("*", "_part.*")
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = counts_df.select(
        "_part",
        *keys,
        F.zeroifnull(F.sum("count").over(preceding_blocks)).alias("_start"),
    )
    offsets_df = (
        offsets_df if lookup_df is None else null_safe_join(offsets_df, lookup_df, keys)
    ).drop(*keys)
    rank_in_block = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        keyed_df.join(offsets_df, "_part")
        .withColumn("rank", F.col("_start") + rank_in_block)
        .drop("_part", "_start")
    )


def with_sorted_rank(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global zero-based row number as the column `rank`. Range partitioning avoids a single-task sort."""
    partitioned_df = store(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    return with_rank(partitioned_df, [], F.col("_range"), order).drop("_range")


def bounded_sample(rows: DataFrame, limit: int, keys: Sequence[str] = ()) -> DataFrame:
    """Sample at most `limit` rows per key, selected by a hash of `doc_id` so the result is deterministic."""
    num_strata = math.ceil(limit / _CHEAP_RANKS)
    stratified_df = rows.withColumn(
        "_stratum", F.pmod(F.hash("doc_id"), F.lit(num_strata))
    )
    return top_n_per_key(
        stratified_df,
        [*keys, "_stratum"],
        [F.xxhash64("doc_id")],
        limit // num_strata,
        "_rank",
    ).drop("_stratum", "_rank")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's id, cast to long, and its readable text."""
    return docs.select(F.col("doc_id").cast("long"), readable().alias("text"))


def left_join_by_doc_id(rows: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left-join `right_df` to `rows` on `doc_id`. Rows with a null id bypass the join to avoid null-key skew."""
    joined_df = rows.where("doc_id IS NOT NULL").join(right_df, "doc_id", "left")
    return joined_df.unionByName(rows.where("doc_id IS NULL"), allowMissingColumns=True)


def pack_original_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the working `columns` and nest the input columns in a struct `original` to avoid name collisions."""
    return docs.select(F.struct("*").alias("original"), *_alias_columns(columns))


def restore_original_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the original columns and add `results`, replacing any columns of the same name."""
    # Select by position, since the original columns may have duplicate names.
    original_names = rows.schema["original"].dataType.names
    columns = [
        F.col(f"_{index}").alias(name)
        for index, name in enumerate([*original_names, *results])
    ]
    flat_df = rows.select("original.*", *results.values()).toDF(
        *(f"_{index}" for index in range(len(columns)))
    )
    result_cols = dict(zip(map(str.lower, results), columns[len(original_names) :]))
    restored_cols = [
        result_cols.pop(name.lower(), column)
        for name, column in zip(original_names, columns)
    ]
    return flat_df.select(*restored_cols, *result_cols.values())


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _salt(salt_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*salt_cols), F.lit(_NUM_SALTS)).cast("int")
