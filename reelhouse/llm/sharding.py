"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and a record goes to the highest-scoring
shard. Scores are independent across shards, so adding, removing or reweighting a shard only moves records to or from
that shard, and only as many as its new share requires.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.frames import (
    pack_original_columns,
    restore_original_columns,
    with_rank,
)
from reelhouse.session import shuffle_partitions

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Map keys to shard ids in proportion to shard weight. Keys are hashed as strings, and null is a valid key."""
    weights = _parse_shard_weights(shards)
    candidates_sql = ", ".join(
        f"named_struct('shard', {int(shard)}, 'weight', {float(weight)}D)"
        for shard, weight in weights
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            return F.struct(
                candidate.weight
                / -F.log(_hash_to_unit_interval(F.xxhash64(key_hash, candidate.shard))),
                candidate.shard.alias("id"),
            )

        return F.array_max(
            F.transform(F.expr(f"array({candidates_sql})"), score_shard)
        )["id"]

    # Wrap the key hash in a single-element array so it is evaluated once rather than once per shard.
    return F.transform(
        F.array(F.xxhash64(F.lit(seed), key.cast("string"))), select_shard
    )[0]


def assign_shards(
    docs: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard`, derived from the `key` column, and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `doc_id`, so row order within a shard is pseudorandom and stable under resharding.
    Duplicate rows, and rows with equal or null keys, share a shard but get distinct slots. Use `key="text"` to
    co-locate identical texts.
    """
    packed = pack_original_columns(
        docs,
        shard=rendezvous_shard(docs[key], shards, seed),
        place=F.xxhash64(F.lit(~seed), docs["doc_id"].cast("string")),
    )
    buckets_per_shard = math.ceil(
        shuffle_partitions(docs.sparkSession) / len(_parse_shard_weights(shards))
    )
    ranked = with_rank(
        packed,
        ["shard"],
        F.floor(_hash_to_unit_interval(F.col("place")) * buckets_per_shard),
        ["place", F.hash("original.text")],
    )
    return restore_original_columns(ranked, shard=F.col("shard"), slot=F.col("rank"))


def write_shards(
    docs: DataFrame, output_dir: str, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Write `assign_shards` output to a new directory as slot-sorted `shard=N/*.parquet` files, and read it back."""
    assigned = assign_shards(docs, shards, key, seed)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _parse_shard_weights(shards: Shards) -> list[tuple[int, float]]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "shards need finite weights that aren't negative, and one above zero"
        )
    return [(shard, weight) for shard, weight in weights.items() if weight]


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_col, 12) + (2**51 + 0.5)) / 2**52
