from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.sharding import assign_shards, rendezvous_shard, write_shards
from reelhouse.session import temporary_settings
from tests.helpers import assert_same_rows, to_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered

NUM_KEYS = 20_000


def count_shard_transitions(spark, before, after):
    shard_cols = [
        rendezvous_shard(F.col("id"), shard_config) for shard_config in (before, after)
    ]
    return Counter(spark.range(NUM_KEYS).select(*shard_cols).collect())


@pytest.mark.parametrize(
    "before, after, changed, share",
    [
        (10, 11, 10, 1 / 11),
        (4, {0: 1, 1: 1, 3: 1}, 2, 1 / 4),
        ({3: 1, 7: 1, 9: 2}, {3: 3, 7: 1, 9: 2, 11: 0}, 3, 1 / 2 - 1 / 4),
    ],
)
def test_resharding_only_moves_keys_to_or_from_changed_shard(
    spark, before, after, changed, share
):
    moved_counts = {
        transition: count
        for transition, count in count_shard_transitions(spark, before, after).items()
        if transition[0] != transition[1]
    }
    assert all(changed in tuple(transition) for transition in moved_counts)
    assert sum(moved_counts.values()) / NUM_KEYS == pytest.approx(share, abs=0.012)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 1: 2, 5: 0.5, 6: 6.5}
    key_fractions = {
        transition[0]: count / NUM_KEYS
        for transition, count in count_shard_transitions(
            spark, weights, weights
        ).items()
    }
    assert key_fractions == pytest.approx(
        {shard: weight / 10 for shard, weight in weights.items()}, abs=0.012
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), shards)


def test_writes_each_row_once_with_contiguous_slots(spark, tmp_path):
    rows = numbered(EDGE_CASE_TEXTS * 10)
    docs = documents(
        spark, rows + rows[:5] + [{"doc_id": None, "text": text} for text in "abc"]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        written_df = write_shards(docs, str(tmp_path / "shards"), 3)
    assert_same_rows(written_df.drop("shard", "slot"), docs)
    assert_same_rows(written_df, assign_shards(docs.coalesce(1), 3))
    for shard in range(3):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in tmp_path.glob(f"shards/shard={shard}/*.parquet")
        ]
        assert all(slots == sorted(slots) for slots in slots_per_file)
        assert sorted(sum(slots_per_file, [])) == list(
            range(sum(map(len, slots_per_file)))
        )


def test_rows_with_same_key_get_same_shard(spark):
    actual = to_dicts(
        assign_shards(documents(spark, numbered(EDGE_CASE_TEXTS * 10)), 7, key="text")
    )
    assert len({(row["text"], row["shard"]) for row in actual}) == len(EDGE_CASE_TEXTS)
