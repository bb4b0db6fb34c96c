import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelhouse.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from reelhouse.llm.signature_tree import SignatureTree
from tests.helpers import assert_same_rows, sorted_column_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    apply_random_edits,
    numbered,
    generate_text,
    with_clashing_columns,
    words_of,
)


def brute_force_similar_pairs(sets, threshold):
    for (left_id, left_set), (right_id, right_set) in combinations(enumerate(sets), 2):
        if left_set and len(left_set & right_set) >= threshold * len(
            left_set | right_set
        ):
            yield left_id, right_id, len(left_set & right_set)


def brute_force_components(sets, threshold):
    labels = list(range(len(sets)))
    for left_id, right_id, _ in brute_force_similar_pairs(sets, threshold):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def shingles(text, n):
    words = words_of(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def build_signature_tree(sets, **options):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.concatenate([list(token_set) for token_set in sets])
    return SignatureTree(sizes, sizes, tokens, np.full(len(sets), 3), **options)


@pytest.mark.parametrize("bits", [1 << 27, 64])
@pytest.mark.parametrize("seed", range(6))
def test_traversal_finds_all_similar_pairs_despite_bit_collisions(seed, bits):
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(400), rng.randint(1, 60))) for _ in range(12)]
    sets = [
        rng.choice(base_sets) | set(rng.sample(range(400), rng.randrange(9)))
        for _ in range(rng.randint(1, 150))
    ]
    labels = build_signature_tree(sets, bits=bits).components(
        Fraction(4, 5), np.arange(len(sets))
    )
    assert labels.tolist() == brute_force_components(sets, Fraction(4, 5))
    pairs = [
        pair
        for batch in build_signature_tree(sets, bits=bits).pairs(Fraction(4, 5))
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(brute_force_similar_pairs(sets, Fraction(4, 5)))


@pytest.mark.parametrize("crowds", [1, 64])
def test_near_duplicate_clusters_avoid_all_pairs_comparison(crowds):
    sets = [
        {*range(100 * (i * crowds // 4096), 100 * (i * crowds // 4096) + 50), -1 - i}
        for i in range(4096)
    ]
    tree = build_signature_tree(sets)
    assert len(set(tree.components(Fraction(9, 10), np.arange(4096)))) == crowds
    assert tree.pairs_tested < 0.03 * 4096**2 / 2


parametrize_whole_and_split = pytest.mark.parametrize(
    "similarity, options",
    [
        (SimilarityConfig(3, 0.9), {}),
        (SimilarityConfig(5, 0.8), {"tree_shingles": 900, "block_bytes": 5000}),
    ],
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base_text = generate_text(rng, 90)
    footer = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[base_text] * 10,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(70)),
    ]
    texts += [f"{generate_text(rng, rng.randrange(14))} {footer}" for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, 1) for text in rng.sample(texts[-110:], 40)
    ] + [base_text.upper(), "ka " * 50, "ka " * 9]
    rng.shuffle(texts)
    return texts


@parametrize_whole_and_split
def test_components_match_brute_force(spark, texts, similarity, options):
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    expected = [
        {"doc_id": doc_id, "n_shingles": len(sets[doc_id]), "component_id": label}
        for doc_id, label in enumerate(
            brute_force_components(sets, similarity.fraction)
        )
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, numbered(texts)), similarity, **options),
        expected,
    )


@parametrize_whole_and_split
def test_join_returns_all_similar_pairs_of_distinct_sets(
    spark, texts, similarity, options
):
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    edges = list(brute_force_similar_pairs(sets, similarity.fraction))
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    joined = join_similar(documents(spark, numbered(texts)), similarity, **options)
    assert_same_rows(
        joined.pairs,
        [
            {
                "class_id": left_id,
                "other_id": right_id,
                "similarity": overlap / len(sets[left_id] | sets[right_id]),
            }
            for left_id, right_id, overlap in edges
            if (class_ids[left_id], class_ids[right_id]) == (left_id, right_id)
        ],
    )
    assert_same_rows(
        joined.members,
        [
            {
                "doc_id": doc_id,
                "n_shingles": len(shingle_set),
                "class_id": class_ids[doc_id],
                "n_links": degrees[doc_id],
            }
            for doc_id, shingle_set in enumerate(sets)
        ],
    )


def test_join_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = numbered(" ".join(words) for words in [WORDS[:14], WORDS[:12], []])
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], {"doc_id": None, "text": rows[0]["text"]}])
    )
    pairs_df, members_df = join_similar(docs)
    assert pairs_df.collect() == [(0, 1, 0.8)]
    assert Counter(members_df.collect()) == {
        (0, 10, 0, 2): 2,
        (1, 8, 1, 2): 1,
        (2, 0, 2, 0): 1,
        (None, 10, None, 0): 1,
    }
    assert all(df.isEmpty() for df in join_similar(documents(spark, [])))


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    """The second text shares 8 of the first text's 10 five-word shingles; the fourth shares 7 of the third's 9."""
    rows = numbered(
        " ".join(words)
        for words in [WORDS[:14], WORDS[:12], WORDS[20:33], WORDS[20:31], [], []]
    )
    rows += [rows[0], rows[1], {"doc_id": None, "text": rows[0]["text"]}]
    assert sorted_column_values(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [None, 0, 2, 3, 4, 5]
