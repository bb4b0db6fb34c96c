import random

import pytest

from reelhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)
from reelhouse.session import create_local_df
from tests.helpers import sorted_column_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    numbered,
    generate_text,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grobnak", "grobnel", "grobnix", "zurf", "blatchy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_maximal_segments(scores, offset=0):
    """Find maximal segments by definition: take the shortest top-scoring segment, then recurse on both sides."""
    ranges = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        ranges,
        key=lambda bounds: (sum(scores[slice(*bounds)]), bounds[0] - bounds[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = offset + start, offset + end - 1, sum(scores[start:end])
    return [
        *brute_force_maximal_segments(scores[:start], offset),
        best_segment,
        *brute_force_maximal_segments(scores[end:], offset + end),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        scores = [rng.randint(-6, 5) for _ in range(rng.randrange(25))]
        assert [
            (segment.first, segment.last, segment.high - segment.low)
            for segment in find_maximal_segments(scores)
        ] == brute_force_maximal_segments(scores)


def test_segment_scan_is_linear_on_descending_sawtooth_input():
    assert len(find_maximal_segments([1, -2] * 200_000)) == 200_000


def generate_toxicity_text(rng, is_toxic):
    words = generate_text(rng, rng.randint(20, 200)).split() + rng.choices(
        INSULTS, k=rng.randint(2, 4) * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = numbered(
        [
            *(generate_toxicity_text(rng, doc_id % 8 == 0) for doc_id in range(400)),
            *EDGE_CASE_TEXTS,
        ]
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 8 == 0 and doc_id < 400)}
        for doc_id in range(len(rows))
    ]
    labels += [
        labels[0],
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 999, "toxic": 1},
    ]
    return train_toxicity(
        documents(spark, rows + rows[:3]), create_local_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(3)
    docs = documents(
        spark,
        numbered(
            [
                *(generate_toxicity_text(rng, doc_id < 30) for doc_id in range(200)),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    assert sorted_column_values(drop_toxic(docs, model), "doc_id") == list(
        range(30, 200 + len(EDGE_CASE_TEXTS))
    )


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    """`grobnuz` is absent from the training data and is recognized by its stem."""
    filler = generate_text(random.Random(4), 30_000)
    text = f"{filler} «Zurf», ka BLATCHY! {filler} grobnuz grobnak"
    long_text_row, null_text_row = map(
        collect_by_doc_id(
            score_toxicity(documents(spark, numbered([text, None])), model)
        ).get,
        (0, 1),
    )
    passages = [
        text[span["start"] : span["end"]] for span in long_text_row["toxic_passages"]
    ]
    assert passages == ["Zurf», ka BLATCHY", "grobnuz grobnak"]
    assert (
        0
        < null_text_row["toxicity"]
        < TOXICITY_THRESHOLD
        < long_text_row["toxicity"]
        <= 1
        and null_text_row["toxic_passages"] == []
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_model_trained_without_both_classes_drops_no_rows(spark, labels):
    docs = documents(spark, numbered(["zurf zurf", "ka lo"]))
    labels_df = create_local_df(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(labels)],
        LABELS_SCHEMA,
    )
    assert drop_toxic(docs, train_toxicity(docs, labels_df)).count() == 2
