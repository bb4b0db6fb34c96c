import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.language_model import SmoothingConfig, score_texts
from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_by_doc_id,
    documents,
    numbered,
    words_of,
)

END = ""


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the n-gram smoothing formula."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.totals = {
            context: next_word_counts.total()
            for context, next_word_counts in self.after.items()
        }

    def events(self, text):
        tokens = [END, *words_of(text), END]
        return [
            (tuple(tokens[max(i - self.smoothing.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, word):
        backoff_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.after[()]) + 1)
        )
        next_word_counts = self.after[context]
        discount = self.smoothing.discount
        escape = self.smoothing.escape
        if not next_word_counts:
            return backoff_prob
        mass = (
            max(next_word_counts[word] - discount, 0)
            + (discount + escape) * len(next_word_counts) * backoff_prob
        )
        return mass / (self.totals[context] + escape * len(next_word_counts))

    def scores(self, text):
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        total = self.totals.get((), 0)
        counts = [unigram_counts[word] for _, word in ngrams]
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": total,
            "unigram_log10": sum(
                math.log10((count + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
                for count in counts
            ),
            "log10": sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        }


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word has three likely successors."""
    state, words = 0, []
    for _ in range(length):
        state = (
            (7 * state + rng.randrange(3)) % 40
            if rng.random() < 0.9
            else rng.randrange(90)
        )
        words.append(WORDS[state])
    return " ".join(words)


def test_probabilities_sum_to_one_per_context():
    rng = random.Random(1)
    model = ReferenceLanguageModel(
        [generate_markov_text(rng, 50) for _ in range(10)], SmoothingConfig()
    )
    for context in [*list(model.after)[:50], ("never", "seen")]:
        assert sum(
            model.chance(context, word) for word in [*model.after[()], "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "smoothing, learn_from",
    [
        (SmoothingConfig(), "source = 'train'"),
        (SmoothingConfig(order=1), "source = 'train'"),
        (SmoothingConfig(order=4, discount=0, escape=2), "source = 'train'"),
        (SmoothingConfig(order=2, escape=0), "false"),
    ],
)
def test_automaton_scores_match_reference_model(spark, smoothing, learn_from):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_markov_text(rng, 5000),
        *(generate_markov_text(rng, rng.randrange(90)) for _ in range(60)),
    ]
    rows = [
        {**row, "source": rng.choice(["train", "train", "test", None])}
        for row in numbered(texts)
    ]
    rows += [rows[-1], {"doc_id": None, "text": "no id", "source": "train"}]
    model = ReferenceLanguageModel(
        [
            row["text"]
            for row in rows
            if row["source"] == "train" and learn_from != "false"
        ],
        smoothing,
    )
    actual = to_dicts(
        score_texts(
            documents(spark, rows), F.expr(learn_from), smoothing, block_bytes=2000
        )
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in rows
    )
    for row in actual:
        expected = model.scores(
            "no id" if row["doc_id"] is None else texts[row["doc_id"]]
        )
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_unseen_text_scores_higher_than_shuffled_text(spark, monkeypatch):
    """Lower HOP_BITS so the counts use a multi-hop exchange, as they would for a very large corpus."""
    monkeypatch.setattr("reelhouse.llm.exchange.HOP_BITS", 2)
    rng = random.Random(3)
    fluent_text = generate_markov_text(rng, 300)
    texts = [
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 300)),
        *(generate_markov_text(rng, 200) for _ in range(50)),
    ]
    scores = collect_by_doc_id(
        score_texts(documents(spark, numbered(texts)), F.col("doc_id") > 1)
    )
    assert scores[0]["log10"] > scores[0]["unigram_log10"] > scores[1]["log10"]
    assert scores[0]["log10"] == pytest.approx(
        ReferenceLanguageModel(texts[2:], SmoothingConfig()).scores(fluent_text)[
            "log10"
        ]
    )
    assert 5 * scores[0]["perplexity"] < scores[1]["perplexity"]
