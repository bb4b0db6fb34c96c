"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
import re
import string
from itertools import product

from reelhouse.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ka", "lo", "mi", "nu", "pé", "ri", "so", "tü", "ve"], repeat=3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE",
    "two words",
    " ",
    "É é",
    "nul\0byte",
    "日本語。中文🙂",
    "x" * 70_000,
    "... !!! ???",
    "İstanbul ẞ K",
]

# Names that collide with the operators' intermediate and output columns, plus some that require quoting.
CLASHING_COLUMNS = [
    "original",
    "rank",
    "size",
    "Shard",
    "slot",
    "copies",
    "count",
    "_salt",
    "_part",
    "scan",
    "counts",
    "block",
    "toxic",
    "TOXICITY",
    "contaminated",
    "removed",
    "node",
    "place",
    "identity",
    "host",
    "language",
    "a.b",
    "c`d e",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        generate_text(rng, rng.randint(4, 12)).capitalize() + rng.choice(".!?")
        for _ in range(count)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1])] = rng.choices(
            WORDS, k=rng.choice([0, 1, 1])
        )
    return " ".join(words)


def numbered(texts, **fields):
    return [
        {"doc_id": doc_id, "text": text, **fields} for doc_id, text in enumerate(texts)
    ]


def documents(spark, rows, partitions=3):
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
