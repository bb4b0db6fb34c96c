import math
import random
from collections import Counter

import pytest

from reelhouse.llm.mixing import mix_sources, plan_mix
from reelhouse.session import create_local_df
from tests.helpers import to_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered, words_of


def allocate_budget(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, repeatedly capping sources at `max_copies` and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets and weight > 0
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | targets | capped_targets
        capped_targets |= newly_capped


def assert_valid_plan(plan, weights, budget, max_copies):
    rows_by_source = {
        source: [row for row in plan if row["source"] == source]
        for source in {row["source"] for row in plan}
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    if not isinstance(weights, dict):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    for source, target in allocate_budget(sizes, weights, budget, max_copies).items():
        rows = rows_by_source[source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in rows
        )
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=2e-6
        )
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 0.1
        assert all(
            0 <= row["copies"] <= max_copies and abs(row["copies"] - row["rate"]) < 1
            for row in rows
        )
        tilts = [
            math.log(row["rate"] / budget) / row["size"]
            for row in rows
            if 1e-200 < row["rate"] < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same text"] * 200,
        *("w " * int(rng.lognormvariate(4, 1.2)) for _ in range(400)),
    ]
    sources = ["hot"] * 6 + ["Z", "a", "é", "", None, "🙂", "￿"]
    rows = [
        {**row, "source": rng.choice(sources)}
        for row in numbered([*texts, "w " * 30_000])
    ]
    return [
        *rows,
        rows[300],
        {"doc_id": None, "text": "w w", "source": "a"},
        {"doc_id": -1, "text": "", "source": "0"},
    ]


@pytest.mark.parametrize(
    "weights, budget, max_copies",
    [((3, 1, 2), 1.5, 2), ((1,), 5, 2), ((1, 300), 0.3, 4)],
)
def test_plan_meets_source_targets_with_exponential_tilting(
    spark, rows, weights, budget, max_copies
):
    plan = to_dicts(plan_mix(documents(spark, rows), weights, budget, max_copies))
    expected_sizes = Counter(
        (row["doc_id"], len(words_of(row["text"]))) for row in rows
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected_sizes
    assert_valid_plan(plan, weights, budget, max_copies)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    weights = {"hot": 1.0, None: 2.0, "a": 1.0, "Z": 0.0}
    weights_df = create_local_df(
        spark,
        [{"source": s, "weight": w} for s, w in weights.items()],
        "source string, weight double",
    )
    plan = to_dicts(plan_mix(documents(spark, rows, 1), weights_df, budget=0.4))
    assert_valid_plan(plan, weights, 0.4, 2)
    mixed_rows = to_dicts(
        mix_sources(documents(spark, rows[::-1], 5), weights_df, budget=0.4)
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
