"""Window calculations give the same result with or without hot key splitting, and splitting reduces skew."""

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import skew, timeline
from reelhouse.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from reelhouse.operators.timeline import Timeline
from reelhouse.session import create_local_df
from tests.brute_force.values import group_rows, sort_distinct_rows
from tests.helpers import assert_same_rows, sorted_column_values

LOOKBACK_CASES = {
    "previous": (
        timeline.previous,
        lambda preceding: preceding[-1] if preceding else None,
    ),
    "known": (
        timeline.last_known_before,
        lambda preceding: next(filter(None, reversed(preceding)), None),
    ),
    "greatest": (
        timeline.max_before,
        lambda preceding: max(filter(None, preceding), default=None),
    ),
    "total": (timeline.sum_before, lambda preceding: sum(filter(None, preceding))),
    "place": (lambda _: timeline.row_number(), lambda preceding: len(preceding) + 1),
}


@pytest.mark.parametrize(
    "hot_keys", [[], ["hot", None], ["hot", "absent", *(f"k{n}" for n in range(40))]]
)
def test_window_functions_match_reference_in_both_directions(
    spark, splitting, hot_keys
):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot", None, f"k{at % 40}"]),
            "at": at,
            "value": rng.choice([None] * 5 + [at + 1]),
        }
        for at in rng.sample(range(1000), 400)
    ]
    expected = []
    for group in group_rows(sort_distinct_rows(rows, "at"), "key").values():
        values = [row["value"] for row in group]
        for index, row in enumerate(group):
            forward = {
                name: reference_fn(values[:index])
                for name, (_, reference_fn) in LOOKBACK_CASES.items()
            }
            backward = {
                f"{name}_back": reference_fn(values[:index:-1])
                for name, (_, reference_fn) in LOOKBACK_CASES.items()
            }
            expected.append(
                {**row, **forward, **backward, "next": backward["previous_back"]}
            )

    with_duplicates_df = create_local_df(
        spark, rows + rows[:50], "key string, at int, value int"
    )
    hot = (
        HotKeys(
            create_local_df(spark, [{"key": key} for key in hot_keys], "key string")
        )
        if hot_keys
        else NO_HOT_KEYS
    )
    result = Timeline.of(
        with_duplicates_df, ["key"], ["at"], hot=hot, drop_copies=True
    ).add(
        **{name: window_fn("value") for name, (window_fn, _) in LOOKBACK_CASES.items()},
        **{
            f"{name}_back": window_fn("value").backward()
            for name, (window_fn, _) in LOOKBACK_CASES.items()
        },
        next=timeline.lead("value"),
    )
    assert_same_rows(result.rows, expected)


def test_hot_key_is_detected_and_split_across_partitions(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS key")
    assert sorted_column_values(find_hot_keys(df, ["key"]).values, "key") == [-1]
    assert not find_hot_keys(df.where("key >= 0"), ["key"])

    numbered_df = (
        Timeline.of(df, ["key"], ["id"]).add(place=timeline.row_number(first=0)).rows
    )
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
        "key = -1"
    )
    task_stats = (
        hot_key_df.groupBy("task")
        .agg(F.expr("count(*) AS n"), F.expr("bool_and(place = id / 3) AS right"))
        .collect()
    )
    assert all(task.right for task in task_stats)
    assert (
        sum(task.n for task in task_stats) == 200_000
        and max(task.n for task in task_stats) < 100_000
    )


def test_chained_steps_share_one_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 7 AS key")
    chained = Timeline.of(df, ["key"], ["id"], drop_copies=True).add(
        before=timeline.previous("id")
    )
    chained.where("before > 3").add(place=timeline.row_number()).rows.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_find_hot_keys_returns_most_frequent_keys_up_to_limit(
    spark, splitting, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    key_counts = {"a": 20, None: 40, "b": 30, "c": 1}
    df = create_local_df(
        spark,
        [{"key": key} for key, count in key_counts.items() for _ in range(count)],
        "key string",
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert sorted_column_values(hot_keys.values, "key") == [None, "b"]
    assert [split_df.count() for split_df in hot_keys.split(df)] == [21, 70]
