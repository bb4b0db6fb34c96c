import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.exact_copies import PatriciaTrie, find_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered


def test_trie_distinguishes_keys_that_are_prefixes_of_other_keys():
    rng, trie = random.Random(1), PatriciaTrie()
    keys = [bytes(rng.choices(b"ab\0", k=rng.randrange(7))) for _ in range(2000)]
    for doc_id, key in enumerate(keys):
        trie.insert(key, b"").add(doc_id, 1)
    actual = {key: (terminal.owner, terminal.copies) for key, terminal in trie.drain()}
    assert actual == {
        key: (keys.index(key), count) for key, count in Counter(keys).items()
    }
    assert trie.size == 0 and not list(trie.drain())


@pytest.mark.parametrize(
    "keep, options",
    [
        ("smallest", {}),
        ("largest", {"trie_bytes": 1}),
        (
            "smallest",
            {"trie_bytes": 1, "content_hash": lambda data: F.lit("all texts collide")},
        ),
    ],
)
def test_duplicate_groups_match_brute_force(spark, keep, options):
    rng = random.Random(2)
    rows = numbered(
        rng.choice([*EDGE_CASE_TEXTS, "x" * 69_999 + "y", "one", "One "])
        for _ in range(80)
    )
    rows += [
        {"doc_id": doc_id, "text": "hot"}
        for doc_id in (-(2**63), 2**63 - 1, *range(100, 400))
    ]
    rows += [
        rows[0],
        rows[0],
        {"doc_id": None, "text": "hot"},
        {"doc_id": None, "text": "alone"},
    ]

    def build_expected_row(row):
        group = [
            other["doc_id"]
            for other in rows
            if (other["text"] or "") == (row["text"] or "")
        ]
        keep_id = (min if keep == "smallest" else max)(
            (doc_id for doc_id in group if doc_id is not None), default=None
        )
        return {
            "doc_id": row["doc_id"],
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": keep_id == row["doc_id"],
        }

    actual_df = find_exact_duplicates(documents(spark, rows), keep, **options)
    assert_same_rows(actual_df.drop("content_hash"), map(build_expected_row, rows))
