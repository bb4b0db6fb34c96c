"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the `documents` schema; the last adds `shard` and `slot`. Every stage accepts empty input.
See each stage's operator for how it handles nulls, duplicates and ties.
"""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.frames import store
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.near_copies import drop_near_duplicates
from reelhouse.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, threshold 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears 0 to 2 times; those with no words are dropped."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard based on its id, and a unique slot within that shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_leaks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
