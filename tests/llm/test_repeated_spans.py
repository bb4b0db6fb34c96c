import random
import re

import pytest

from reelhouse.llm.repeated_spans import SpanConfig, remove_repeated_spans
from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    numbered,
    generate_text,
    sentences,
    words_of,
)


def brute_force_remove_spans(texts, config):
    """Scan the texts in order, yielding the words of each after removing previously seen spans."""
    seen = set()
    for text in texts:
        parts = re.split(r"""\n|(?<=[.!?])[ \t]|(?<=[.!?]["')\]])[ \t]""", text or "")
        sentence_words, duplicate_indices = [
            words for words in map(words_of, parts) if words
        ], set()
        for start in range(len(sentence_words)):
            for end in range(start + 1, len(sentence_words) + 1):
                span = tuple(sum(sentence_words[start:end], []))
                if (
                    len(span) >= config.enough_words
                    or end - start >= config.sentences
                    and len(span) >= config.min_words
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        yield [
            word
            for i, words in enumerate(sentence_words)
            if i not in duplicate_indices
            for word in words
        ]


@pytest.mark.parametrize(
    "rule", [SpanConfig(), SpanConfig(sentences=2, min_words=1, enough_words=99)]
)
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(1)
    shared_passages = [sentences(rng, count) for count in (1, 2, 3, 5, 9)] + [
        'He said "no." (Twice!) ' * 6
    ]
    texts = [
        rng.choice([" ", "\n", "\n\n"]).join(
            rng.choice([*shared_passages, sentences(rng, 2)])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, sentences(rng, 4000) + " " + shared_passages[4]]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, numbered(texts)), rule)
    )
    for doc_id, expected_words in enumerate(brute_force_remove_spans(texts, rule)):
        row = actual[doc_id]
        assert words_of(row["text"]) == expected_words and row["removed_words"] == len(
            words_of(texts[doc_id])
        ) - len(expected_words)
        assert row["has_repeat"] or row["text"] == texts[doc_id]


def test_preserves_first_occurrence_and_line_breaks(spark):
    passage = sentences(random.Random(2), 8)
    texts = [
        f"Intro.\n{passage}",
        f"Voilà é. {passage}\nNext line.",
        passage.replace(" ", "  "),
    ]
    rows = numbered(texts + ["Yes. No. So."] * 2)
    rows += [rows[0], rows[1], {"doc_id": None, "text": passage}]
    actual = to_dicts(remove_repeated_spans(documents(spark, rows)))
    assert len(actual) == len(rows)
    assert {(row["doc_id"], row["text"]) for row in actual} == {
        (0, rows[0]["text"]),
        (1, "Voilà é.\nNext line."),
        (2, ""),
        (3, "Yes. No. So."),
        (4, "Yes. No. So."),
        (None, passage),
    }
    assert next(row["removed"] for row in actual if row["doc_id"] == 1) == [
        {"start": 9, "end": 10 + len(passage)}
    ]


def test_detects_long_repeated_spans_regardless_of_sentence_boundaries(spark):
    rng = random.Random(3)

    def generate_punctuated_text(length, break_prob):
        separators = rng.choices(
            [" ", ". ", "\n"],
            [1 - break_prob, break_prob / 2, break_prob / 2],
            k=length,
        )
        return "".join(
            word + separator
            for word, separator in zip(generate_text(rng, length).split(), separators)
        )

    texts = []
    for break_prob in [0, 0.01, 0.03, 0.06, 0.1, 0.3] * 60:
        passage = generate_punctuated_text(
            SpanConfig().passage_words, break_prob
        ).rstrip()
        for separator in " \n":
            texts.append(
                generate_punctuated_text(rng.randrange(70), break_prob)
                + passage
                + separator
                + generate_punctuated_text(rng.randrange(70), break_prob)
            )
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, numbered(texts))))
    assert [actual[doc_id]["has_repeat"] for doc_id in range(len(texts))] == [
        False,
        True,
    ] * 360


def test_removes_only_repeated_span_from_long_sentence(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 400)
    prefix = generate_text(rng, 3000)
    suffix = generate_text(rng, 3000)
    texts = [
        f"{generate_text(rng, 77)} {passage} end",
        f"{prefix} {passage} {suffix}",
        "ha " * 60,
        "oh " + "ha " * 99,
    ]
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, numbered(texts))))
    assert actual[0]["text"] == texts[0] and len(actual[1]["removed"]) == 1
    assert actual[1]["text"].startswith(prefix) and actual[1]["text"].endswith(suffix)
    assert 400 - 2 * SpanConfig().run_words < actual[1]["removed_words"] <= 400
    assert actual[3]["removed_words"] > 99 - 2 * SpanConfig().run_words
