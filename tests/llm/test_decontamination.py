import random
import re

import numpy as np
import pyarrow as pa

from reelhouse.llm import decontamination
from reelhouse.llm.decontamination import (
    MATCH,
    PENALTY,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from reelhouse.llm.words import tokenize_alphanumeric
from reelhouse.session import create_local_df
from tests.helpers import sorted_column_values, to_dicts, distinct_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    generate_text,
)


def brute_force_alignment_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage):
            diagonal_score = prev_row[pos] + (
                MATCH if item_word == passage_word else -PENALTY
            )
            row.append(
                max(0, diagonal_score, prev_row[pos + 1] - PENALTY, row[-1] - PENALTY)
            )
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return create_local_df(
        spark,
        [*rows, *rows[:1], {"text": "an item without an id"}],
        "item_id long, text string",
    )


def test_smith_waterman_matches_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        item, passage = (
            rng.choices(range(4), k=rng.randrange(length)) for length in (12, 30)
        )
        score, start, end = smith_waterman(np.array(item), np.array(passage))
        assert (
            score
            == brute_force_alignment_score(item, passage)
            == brute_force_alignment_score(item, passage[start:end])
        )


def test_find_contamination_matches_all_pairs_alignment(spark):
    rng = random.Random(2)
    items = [generate_text(rng, length) for length in (16, 20, 30, 40, 60)]
    copies = [
        apply_random_edits(rng, item, round(edit_rate * len(item.split())))
        for item in items
        for edit_rate in (0, 0.1, 0.2, 0.3)
    ]
    passages = [
        *copies,
        *(" ".join(item.split()[:6]) for item in items),
        f"{items[0]} {items[3]}",
        *[""] * 10,
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(80))} {passage} {generate_text(rng, rng.randrange(80))}"
        for passage in passages
    ]
    alignments = {
        (doc_id, item_id, brute_force_alignment_score(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        alignment
        for alignment in alignments
        if alignment[2] >= MATCH * len(items[alignment[1]].split()) / 2
    }
    assert len(expected) == len(copies) + 2
    matches_df = find_contamination(
        documents(spark, numbered([*texts, *EDGE_CASE_TEXTS[:-1]])),
        benchmark(spark, [*items, *EDGE_CASE_TEXTS]),
    )
    assert distinct_tuples(matches_df, "doc_id", "item_id", "score") == expected


def test_detects_item_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(3)
    item = generate_text(rng, 25)
    reformatted_item = re.sub(
        " ", lambda _: rng.choice([", ", " — ", "\n"]), item.upper()
    )
    text = f"{generate_text(rng, 40_000)} «{reformatted_item}»"
    (match,) = to_dicts(
        find_contamination(
            documents(spark, numbered([text]) * 2), benchmark(spark, [item])
        )
    )
    assert (
        match["similarity"] == 1
        and text[match["start"] : match["end"]] == reformatted_item
    )


def test_detects_frequent_items_but_ignores_common_phrases(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_SCREEN_BITS", 128)
    rng = random.Random(4)
    common_prefix = "which of the following is true"
    items = [f"{common_prefix} {generate_text(rng, 20)}" for _ in range(30)] + [
        "just three words"
    ]
    texts = [
        f"{generate_text(rng, 9)} {[items[0], items[-1], common_prefix][doc_id % 3]} {generate_text(rng, 9)}"
        for doc_id in range(450)
    ]
    docs_df = documents(spark, [*numbered(texts), {"doc_id": None, "text": items[0]}])
    assert sorted_column_values(
        drop_contaminated(docs_df, benchmark(spark, items)), "doc_id"
    ) == [None, *range(2, 450, 3)]


def test_detects_edited_copies_when_many_documents_or_items_share_seeds(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, 40) for _ in range(3)]
    # Synthetic near-duplicates with every fourth word replaced.
    repeated_copy, copy_among_exact_matches, multi_item_copy = (
        " ".join(
            "changed" if pos % 4 == 3 else word for pos, word in enumerate(item.split())
        )
        for item in originals
    )
    items = [*originals, *[originals[2]] * 110]
    passages = [
        *[repeated_copy] * 110,
        copy_among_exact_matches,
        *[originals[1]] * 110,
        multi_item_copy,
    ]
    texts = [
        f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}"
        for passage in passages
    ]
    scores = {
        (text, item): brute_force_alignment_score(item.split(), text.split())
        for text in texts
        for item in originals
    }
    expected = {
        (doc_id, item_id, scores[text, item])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if scores[text, item] >= MATCH * 20
    }
    assert {alignment[0] for alignment in expected} == set(range(len(texts)))
    matches_df = find_contamination(
        documents(spark, numbered(texts)), benchmark(spark, items)
    )
    assert distinct_tuples(matches_df, "doc_id", "item_id", "score") == expected


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(6)
    items, passages = (
        [" ".join(rng.choices("abcdefgh", k=rng.randrange(length))) for _ in range(400)]
        for length in (12, 30)
    )
    tokens = (
        tokenize_alphanumeric(pa.array(texts))
        for texts in ([*items, "a b", "a b", "a"], [*passages, "a x b", "x y", ""])
    )
    upper_bounds = decontamination._compute_score_upper_bounds(*tokens).tolist()
    assert all(
        brute_force_alignment_score(a.split(), b.split()) <= bound
        for a, b, bound in zip(items, passages, upper_bounds)
    )
    assert upper_bounds[400:] == [2 * MATCH - PENALTY, 0, 0]
