"""Text scoring with a smoothed n-gram language model, represented as a weighted backoff automaton.

A state is a context of up to n - 1 words. An arc consumes a word that followed the context in training and is weighted
by its log-probability. A failure arc drops the oldest context word and applies the backoff weight. A text is scored in
one left-to-right pass that tracks the state and sums the weights.

Counts cover all training text without pruning, so the automaton is as large as the corpus and is never materialized on
one node. Each block of documents fetches counts only for the states and arcs its text can reach (see `exchange`).

Smoothing combines interpolated absolute discounting and Witten-Bell, with a uniform base distribution over the
vocabulary plus one unknown word. With `c` for counts and `T(h)` for the number of distinct successors of context `h`:

    P(w | h) = (max(c(hw) - discount, 0) + (discount + escape) * T(h) * P(w | shorter h)) / (c(h) + escape * T(h))
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import lengths_to_offsets, unique_with_inverse, extend_hash
from reelhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from reelhouse.llm.exchange import decode_responses
from reelhouse.operators.keyed import union_by_name

# Sentinel hash for the end-of-sequence (EOS) token. As a context, it marks the start of the next text.
_EOS_HASH = np.uint64(0x8000000080000000)
# A block's token stream is split into lanes of this length, and scoring is vectorized across lanes.
_LANE_TOKENS = 64
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_log10 double, log10 double"


@dataclass(frozen=True)
class SmoothingConfig:
    """The maximum n-gram order, the absolute discount, and the Witten-Bell escape weight per distinct successor."""

    order: int = 3
    discount: float = 0.75
    escape: float = 1.0

    def __post_init__(self):
        if (
            self.order < 1
            or not 0 <= self.discount < 1
            or self.escape < 0
            or self.discount + self.escape == 0
        ):
            raise ValueError(
                "needs an order from 1, a discount in [0, 1), an escape from 0, and one of these above 0"
            )

    def shares(
        self, count: np.ndarray, n_successors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's normalization factor and backoff weight. Unseen contexts have a backoff weight of 1."""
        norm_factor = 1 / np.maximum(count + self.escape * n_successors, 1)
        return norm_factor, np.where(
            n_successors > 0,
            (self.discount + self.escape) * n_successors * norm_factor,
            1.0,
        )


@dataclass(frozen=True)
class BackoffAutomaton:
    """State 0 is the empty context and has an arc for every word. Arcs are sorted by `state * n_words + word`."""

    n_words: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs as needed. Return the new states and the weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_keys = states[pending] * self.n_words + words[pending]
            arc_indices = np.searchsorted(self.arcs, arc_keys, "right") - 1
            found = self.arcs[arc_indices] == arc_keys
            matched, pending = pending[found], pending[~found]
            weights[matched] += self.arc_weights[arc_indices[found]]
            states[matched] = self.arc_targets[arc_indices[found]]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def read(self, words: np.ndarray, context_size: int) -> np.ndarray:
        """Return each word's weight. Lanes overlap by `context_size` words, the longest context a state can hold."""
        n_lanes = -(-len(words) // _LANE_TOKENS)
        padded = np.pad(
            words, (context_size, n_lanes * _LANE_TOKENS - len(words)), "edge"
        )
        states = np.zeros(n_lanes, np.int64)
        weights = np.zeros((context_size + _LANE_TOKENS, n_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[position::_LANE_TOKENS][:n_lanes]
            )
        return weights[context_size:].T.ravel()[: len(words)]


@dataclass(frozen=True)
class _NgramLevel:
    """A block's distinct n-grams of one order, sorted by `context` and last `word`.

    `context` (the prefix) and `shorter` (the suffix, without the first word) are indices into the (n - 1)-grams.
    """

    hashes: np.ndarray
    context: np.ndarray
    word: np.ndarray
    shorter: np.ndarray
    trained: np.ndarray


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `learn_from` is true, then score every row.

    Text is split on whitespace, ASCII-lowercased and terminated with EOS; a null or empty text contains only EOS.
    Returns `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the text's `log10`
    probability, its `perplexity`, and `unigram_log10`, a unigram baseline with add-0.5 smoothing.

    Duplicate rows are counted and scored separately, and ids may be null. Other columns are ignored. Without training
    rows, every token maps to the unknown word and has probability 1. To train on one corpus and score another, pass
    their union.
    """
    corpus = BlockedCorpus.of(docs, learn_from, block_bytes)
    # Count the highest order first: its responses tell each block which successors to report for a context.
    responses = {}
    for n in range(smoothing.order, 0, -1):
        responses[n] = corpus.count(
            partial(_build_count_request, n), responses.get(n + 1)
        )
    train_tokens = corpus.marked_tokens
    vocab_size = responses[1].agg(F.zeroifnull(F.sum("n_first"))).first()[0]

    all_responses = union_by_name(
        *(df.withColumn("n", F.lit(n)) for n, df in responses.items())
    )
    scores = corpus.apply(
        partial(_score_block, smoothing, train_tokens, vocab_size),
        all_responses,
        _SCORE_SCHEMA,
    )
    return scores.withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "perplexity": F.expr("pow(10, -log10 / n_tokens)"),
        }
    )


def _build_token_stream(block: Block) -> np.ndarray:
    """Return the block's word ids, with EOS inserted before the first document and after each document."""
    return np.insert(
        block.words, lengths_to_offsets(block.lengths), len(block.vocabulary)
    )


def _build_ngram_levels(block: Block, order: int) -> list[_NgramLevel]:
    """Build the n-grams of each order up to `order`. Those spanning a document boundary get no training count."""
    stream = _build_token_stream(block)
    word_hashes = np.append(block.vocabulary, _EOS_HASH)
    train_mask = np.append(False, np.repeat(block.marks, block.lengths + 1))
    root = np.zeros(len(word_hashes), np.int64)
    levels = [
        _NgramLevel(
            word_hashes,
            root,
            np.arange(len(word_hashes)),
            root,
            np.bincount(stream[train_mask], minlength=len(word_hashes)),
        )
    ]
    prev_ids = stream
    for n in range(2, order + 1):
        keys, ngram_ids = unique_with_inverse(
            prev_ids[:-1] * len(word_hashes) + stream[n - 1 :]
        )
        context, word = np.divmod(keys, len(word_hashes))
        suffix = np.empty_like(keys)
        suffix[ngram_ids] = prev_ids[1:]
        train_mask = (
            train_mask[1:]
            if n == 2
            else train_mask[1:]
            & (stream[1 : 1 + len(ngram_ids)] != len(block.vocabulary))
        )
        hashes = extend_hash(levels[-1].hashes[context], word_hashes[word])
        levels.append(
            _NgramLevel(
                hashes,
                context,
                word,
                suffix,
                np.bincount(ngram_ids[train_mask], minlength=len(keys)),
            )
        )
        prev_ids = ngram_ids
    return levels


def _build_count_request(
    n: int, block: Block, longer_answers: pa.Table | None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Report each n-gram's count and distinct successor count. Only the first block with a successor reports it."""
    if longer_answers is None:
        ngrams = _build_ngram_levels(block, n)[-1]
        return ngrams.hashes, [ngrams.trained]
    ngrams, higher_order = _build_ngram_levels(block, n + 1)[-2:]
    _, is_first = decode_responses(higher_order.hashes, longer_answers, 0)
    return ngrams.hashes, [
        ngrams.trained,
        np.bincount(higher_order.context[is_first], minlength=len(ngrams.hashes)),
    ]


def _build_automaton(
    smoothing: SmoothingConfig,
    levels: list[_NgramLevel],
    totals: list[np.ndarray],
    tokens: int,
    vocabulary: int,
) -> BackoffAutomaton:
    """Build the part of the automaton reachable from a block. States are numbered level by level, after the root."""
    n_words = len(levels[0].hashes)
    state_offsets = lengths_to_offsets([1, *(len(ngrams.hashes) for ngrams in levels)])
    norm_factor, backoff = smoothing.shares(np.array([tokens]), np.array([vocabulary]))
    probs = np.array([1 / (vocabulary + 1)])
    arcs, arc_weights, arc_targets, failure_weights, failure_targets = tables = (
        [],
        [],
        [],
        [[0.0]],
        [[0]],
    )
    for n, (ngrams, (count, *successor_counts)) in enumerate(zip(levels, totals), 1):
        discounted_probs = (
            np.maximum(count - smoothing.discount, 0) * norm_factor[ngrams.context]
        )
        probs = discounted_probs + backoff[ngrams.context] * probs[ngrams.shorter]
        seen = np.flatnonzero((count > 0) | (n == 1))
        arcs.append(
            (state_offsets[n - 1] + ngrams.context[seen]) * n_words + ngrams.word[seen]
        )
        arc_weights.append(np.log10(probs[seen]))
        arc_targets.append(
            state_offsets[n] + seen
            if successor_counts
            else state_offsets[n - 1] + ngrams.shorter[seen]
        )
        if successor_counts:
            norm_factor, backoff = smoothing.shares(count, successor_counts[0])
            failure_weights.append(np.log10(backoff))
            failure_targets.append(state_offsets[n - 1] + ngrams.shorter)
    return BackoffAutomaton(n_words, *map(np.concatenate, tables))


def _score_block(
    smoothing: SmoothingConfig,
    tokens: int,
    vocabulary: int,
    block: Block,
    answers: pa.Table,
) -> pa.Table:
    levels = _build_ngram_levels(block, smoothing.order)
    stream = _build_token_stream(block)
    totals = [
        decode_responses(
            ngrams.hashes,
            answers.filter(pc.equal(answers["n"], n)),
            1 + (n < smoothing.order),
        )[0]
        for n, ngrams in enumerate(levels, 1)
    ]
    weights = _build_automaton(smoothing, levels, totals, tokens, vocabulary).read(
        stream, smoothing.order - 1
    )[1:]
    counts = totals[0][0][stream[1:]]
    doc_offsets = lengths_to_offsets(block.lengths + 1)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": block.marks,
            "n_tokens": block.lengths + 1,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "unigram_log10": np.add.reduceat(
                np.log10((counts + 0.5) / (tokens + 0.5 * (vocabulary + 1))),
                doc_offsets,
            ),
            "log10": np.add.reduceat(weights, doc_offsets),
        }
    )
