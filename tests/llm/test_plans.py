"""Check the operators' query plans, and that edge-case rows and lost shuffle files don't change their results."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import frames
from reelhouse.llm.exact_copies import find_exact_duplicates
from reelhouse.llm.language_model import SmoothingConfig, score_texts
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.token_counts import Vocabulary, count_tokens
from reelhouse.scratch import materialize
from tests.helpers import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.test_plans import get_query_plan, steps


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the intermediate DataFrames that operators materialize."""
    captured_dfs = []
    monkeypatch.setattr(
        frames, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


@pytest.fixture
def docs(spark):
    return materialize(documents(spark, numbered(EDGE_CASE_TEXTS, source="a")))


def test_mixing_and_sharding_avoid_python_udfs_and_cross_joins(docs, stored_plans):
    result_df = assign_shards(mix_sources(docs, [1]), 3)
    plan_nodes = [node for df in (*stored_plans, result_df) for node in steps(df)]
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", node)
    ]


def test_count_tokens_avoids_shuffle_and_evaluates_udf_once(docs):
    plan_nodes = steps(count_tokens(docs, Vocabulary({})).where("n_tokens > 1"))
    assert "Exchange" not in plan_nodes and plan_nodes.count("ArrowEvalPython") == 1


def test_materialized_words_are_never_shuffled(docs, stored_plans):
    scores_df = score_texts(docs, F.lit(True), SmoothingConfig(order=2))
    shuffle_inputs = [
        columns
        for df in (*stored_plans, scores_df)
        for columns in re.findall(r"\) Exchange\n(.*)", get_query_plan(df))
    ]
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "words" in columns
    ]


def test_task_retry_partitions_duplicates_deterministically(spark, stored_plans):
    """After an executor is lost, a recomputed partition can have a different row order."""
    rows = numbered(EDGE_CASE_TEXTS * 5)
    for attempt_rows in (rows, rows[::-1]):
        find_exact_duplicates(documents(spark, attempt_rows, partitions=1))
    assert_same_rows(*stored_plans)


def test_preserves_column_order_with_duplicate_names(docs):
    result_df = count_tokens(
        docs.selectExpr("1 AS x", "'old' AS N_TOKENS", "2 AS x", "text"), Vocabulary({})
    )
    assert result_df.columns == ["x", "n_tokens", "x", "text", "n_pretokens"]
    assert tuple(result_df.where("text = 'One'").first()) == (1, 4, 2, "One", 1)


def test_pipeline_handles_duplicate_rows_null_ids_and_invalid_utf8(spark, sample_dir):
    rng = random.Random(1)
    rows = (
        numbered([generate_text(rng, 30) for _ in range(10)]) * 3
        + [{"doc_id": None, "text": generate_text(rng, 30)}] * 2
        + [{}]
    )
    # Append synthetic bytes that are not valid UTF-8.
    malformed_text = F.expr(
        "if(doc_id = 0, concat(text, CAST(X'C3FF' AS string)), text)"
    )
    docs, row_counts = (
        with_clashing_columns(
            documents(spark, rows).withColumn("text", malformed_text)
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        row_counts.append(docs.count())
    assert row_counts == [33, 13, 13, 18, 18]
    assert set(
        Counter(
            (row["shard"], row["slot"])
            for row in to_dicts(docs.select("shard", "slot"))
        ).values()
    ) == {1}
