"""Tests for the shared DataFrame helpers, using skewed data in which one hot key holds half of the rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.llm import frames
from reelhouse.llm.components import connected_components
from reelhouse.session import create_local_df, temporary_settings
from tests.helpers import assert_same_rows, distinct_tuples


def skewed(spark):
    return spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, NULL, id % 700) AS key"
    )


def test_group_aggregates_match_window_and_spread_hot_key_across_partitions(spark):
    df = skewed(spark)
    actual_df = frames.with_group_aggregates(
        df, ["key"], ["doc_id"], total=F.sum("doc_id")
    )
    assert_same_rows(
        actual_df,
        df.withColumn("total", F.sum("doc_id").over(Window.partitionBy("key"))),
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, shuffle_join_conf):
        assert (
            actual_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1000
        )


def test_ranks_match_single_sort(spark):
    df = skewed(spark)
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy("doc_id")) - 1
    ranked_df = frames.with_rank(df, ["key"], F.expr("doc_id div 99"), ["doc_id"])
    assert_same_rows(ranked_df, df.withColumn("rank", expected_rank))
    assert_same_rows(
        frames.with_sorted_rank(df, [F.desc("doc_id")]),
        df.withColumn("rank", 3999 - F.col("doc_id")),
    )


def test_sample_size_is_bounded_per_key(spark):
    sizes = dict(
        frames.bounded_sample(skewed(spark), 1200, ["key"])
        .groupBy("key")
        .count()
        .collect()
    )
    assert sizes.pop(None) == 1200 and sum(sizes.values()) == 2000


def test_broadcasts_only_dataframes_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    plans = [
        frames.materialize_for_join(spark.range(size))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for size in (10, 11)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    edges_df = create_local_df(
        spark,
        [{"node": src, "other": dst} for src, dst in edges],
        "node long, other long",
    )
    assert distinct_tuples(connected_components(edges_df), "node", "component") == {
        *((node, -20) for node in range(-19, 20)),
        *((node, 100) for node in [*range(101, 400), 999]),
        (61, 60),
    }
