"""Deduplicate wide rows without shuffling the rows that are already unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keyed import deduplicate_by_key
from reelhouse.scratch import materialize

# Maximum number of rows in the broadcast bitmap, each holding one 64-bit word.
_MARK_ROWS = 1 << 20


def drop_sparse_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, like `deduplicate_by_key`, optimized for tables where most keys are unique.

    Each duplicate key is hashed to a bit in a broadcast bitmap (a single-hash Bloom filter). Only rows whose bit is
    set are sorted and shuffled. False positives are shuffled too, but do not affect the result.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_MARK_ROWS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    duplicate_keys = rows.groupBy(*keys).count().where("count > 1")
    bitmap = F.broadcast(
        materialize(
            duplicate_keys.groupBy(word_index.alias("_place")).agg(
                F.bit_or(bit_mask).alias("_marks")
            )
        )
    )
    is_bit_set = (word_index == F.col("_place")) & (
        bit_mask.bitwiseAND(F.col("_marks")) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_anti").unionByName(
        deduplicate_by_key(rows.join(bitmap, is_bit_set, "left_semi"), keys)
    )
