"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `{table}.parquet`. Every query returns one row per document or page.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import flag_contaminated
from reelhouse.llm.exact_copies import find_exact_duplicates
from reelhouse.llm.language_id import identify_languages, train_text_model
from reelhouse.llm.language_model import score_texts
from reelhouse.llm.mixing import plan_mix
from reelhouse.llm.near_copies import SimilarityConfig, find_near_duplicates
from reelhouse.llm.repeated_spans import remove_repeated_spans
from reelhouse.llm.sharding import rendezvous_shard, write_shards
from reelhouse.llm.token_counts import Vocabulary, count_tokens
from reelhouse.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from reelhouse.scratch import new_scratch_path
from reelhouse.sources.inputs import input_path

# Training mix settings: weights cycled over the sorted sources, size relative to the corpus, and maximum epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
NUM_SHARDS = 40
# Per-record overhead in a shard, excluding the text.
RECORD_BYTES = 16
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each cleaned text with removal statistics."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "has_repeat",
        "removed_words",
        F.size("removed").alias("removed_passages"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document. By default, the vocabulary is loaded from `$TOKENIZER_DIR`."""
    vocabulary = Vocabulary.load(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document (largest id) with identical text."""
    groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return groups.withColumnRenamed("content_hash", "text_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of leaked benchmark items and the closest match for each document."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs.select("doc_id", "text"), benchmark_items).selectExpr(
        "doc_id",
        "contaminated",
        "leaked_items",
        "zeroifnull(closest_leak.similarity) AS similarity",
        "closest_leak.item_id",
        "closest_leak.start",
        "closest_leak.end",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained without the 20% `held_out` split."""
    return score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~_in_fold(1, of=5)
    ).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_log10 AS base_score",
        "log10 AS score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document shards to scratch space and return a manifest, including assignments if one shard were added."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


QUERIES = (
    near_copies,
    source_mix,
    repeated_passages,
    toxicity_scores,
    token_counts,
    exact_copies,
    benchmark_leaks,
    language_model_scores,
    page_languages,
    document_shards,
)
