"""Toxic passage detection using maximal-scoring segment search.

Each word is scored by the log-odds that a document containing it is toxic, learned from labelled documents. Dirichlet
priors shrink a word's estimate towards its stem's, and the stem's towards the corpus base rate. All other words share
one negative score. A linear scan (Ruzzo and Tompa, 1999) then finds every maximal segment of a text, so a short passage
is not diluted by a long document around it.

In clean text, the number of segments above a score is approximately Poisson, with an exponentially decaying mean
(Karlin and Altschul, 1990). This extreme-value distribution is fitted to the clean labelled documents and gives each
segment a p-value. Significant p-values are combined with Fisher's method, and logistic regression maps the result to a
probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    mark_run_starts,
    distinct,
    to_list_array,
    lengths_to_parent_indices,
    iter_slices,
    to_struct_array,
    make_text_udf,
)
from reelhouse.llm.frames import (
    bounded_sample,
    select_id_and_text,
    pack_original_columns,
    store,
    materialize_for_join,
    materialize_with_metrics,
    restore_original_columns,
)
from reelhouse.llm.words import TokenizedTexts, tokenize_alphanumeric, readable

MAX_LABELLED = 200_000
TOXICITY_THRESHOLD = 0.3
SIGNIFICANCE_LEVEL = 0.05

_STEM_BYTES = 4
# Cap on the documents one word contributes to its stem's counts, so it takes several related words to flag a stem.
_STEM_VOTES = 2
# A token is informative only if it at least doubles the odds and its counts reach this z-score.
_MIN_LOG_ODDS = math.log(2)
_MIN_Z_SCORE = 3.5
_COUNT_SLICE_BYTES = 4 << 20
_SCAN_SCHEMA = "struct<n_words long, segments array<struct<start long, end long, log_odds double>>>"


class Segment(NamedTuple):
    """A run of scores from index `first` to `last`, inclusive.

    `low` and `high` are the cumulative sums before and after it. `lower` indexes the closest earlier segment with a
    smaller `low`.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: Sequence[float]) -> list[Segment]:
    """Return all maximal-scoring segments from left to right, in linear time (Ruzzo-Tompa)."""
    segments: list[Segment] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, low, total = index, total, total + score
        if score <= 0:
            continue
        predecessor = len(segments) - 1
        while True:
            while predecessor >= 0 and segments[predecessor].low >= low:
                predecessor = segments[predecessor].lower
            if predecessor < 0 or segments[predecessor].high >= total:
                break
            to_merge = segments[predecessor]
            del segments[predecessor:]
            first = to_merge.first
            low = to_merge.low
            predecessor = to_merge.lower
        segments.append(Segment(first, index, low, total, predecessor))
    return segments


@dataclass(frozen=True)
class Lexicon:
    """The `log_odds` of hashed words and stems. Unmatched or low-scoring words are penalized by `drift`."""

    tokens: pd.Index
    log_odds: np.ndarray
    drift: float

    def scan(self, text: Column) -> Column:
        """Return a struct column with each text's word count and maximal segments."""
        return make_text_udf(self._scan, _SCAN_SCHEMA)(text)

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        word_indices, stem_indices = (
            self.tokens.get_indexer(hashes) for hashes in _tokens(words)
        )
        scores = np.append(self.log_odds, 0)[
            np.where(word_indices >= 0, word_indices, stem_indices)
        ]
        hits = np.flatnonzero(scores >= _MIN_LOG_ODDS)
        # Collapse each run of non-hits into a single gap penalty, interleaved with the hit scores.
        interleaved = (
            np.column_stack(
                [(1 - np.diff(hits, prepend=-1)) * self.drift, scores[hits]]
            )
            .ravel()
            .tolist()
        )
        text_starts = np.flatnonzero(mark_run_starts(words.texts_of(hits))).tolist()
        first_hits, last_hits, segment_scores = [], [], []
        for start, stop in zip(text_starts, [*text_starts[1:], len(hits)]):
            for segment in find_maximal_segments(interleaved[2 * start + 1 : 2 * stop]):
                first_hits.append(start + segment.first // 2)
                last_hits.append(start + segment.last // 2)
                segment_scores.append(segment.high - segment.low)
        text_indices = words.texts_of(hits[first_hits])
        segments = to_struct_array(
            start=words.characters(text_indices, words.starts[hits[first_hits]]),
            end=words.characters(text_indices, words.ends[hits[last_hits]]),
            log_odds=np.array(segment_scores, float),
        )
        return to_struct_array(
            n_words=words.counts,
            segments=to_list_array(
                np.bincount(text_indices, minlength=len(texts)), segments
            ),
        )


@dataclass(frozen=True)
class Calibration:
    """The null distribution (per-word segment `rate` and score `decay` in clean text) and logistic coefficients."""

    rate: float
    decay: float
    intercept: float = -6.0
    slope: float = 2.5

    def passages(self, scan: Column) -> Column:
        """Return the segments with `surprise` added: the negative log p-value of their score in clean text."""

        def with_surprise(segment: Column) -> Column:
            log_expected = F.log(self.rate * scan.n_words) - self.decay * (
                segment.log_odds - _MIN_LOG_ODDS
            )
            # In the far tail the p-value equals the expected count, so stay in log space to avoid underflow.
            surprise = F.when(log_expected < -30, -log_expected).otherwise(
                -F.log(-F.expm1(-F.exp(log_expected)))
            )
            return segment.withField("surprise", surprise)

        return F.transform(scan.segments, with_surprise)

    def probability(self, passages: Column) -> Column:
        """Return the probability that a document with these passages is toxic."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * _evidence_score(passages)))


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by `train_toxicity`. It is small and can be pickled for later runs."""

    lexicon: Lexicon
    calibration: Calibration


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    prior: float = 10.0,
    drift: float = 0.05,
) -> ToxicityModel:
    """Train a model on at most `max_labelled` rows of `labels` (`doc_id`, and `toxic` as 0 or 1).

    `prior` is the weight of the Dirichlet priors, in documents. Null labels and ids are ignored. Identical texts are
    deduplicated and labelled toxic if any copy is. Without examples of both classes, the model detects nothing.
    """
    examples = _sample_training_examples(docs, labels, max_labelled)
    counts, base_rate = _select_informative_tokens(examples)

    def build_lexicon(held_out_toxic: int = 0, held_out_docs: int = 0) -> Lexicon:
        adjusted_counts = counts.assign(
            toxic=counts.toxic - held_out_toxic, seen=counts.seen - held_out_docs
        )
        return _estimate_lexicon(adjusted_counts, base_rate, prior, drift)

    # Leave-one-out: subtract each example's own contribution from the counts, so it scores like an unseen document.
    toxic_scans, clean_scans = (
        examples.where(F.col("toxic") == label).select(
            "toxic", build_lexicon(label, 1).scan(F.col("text")).alias("scan")
        )
        for label in (1, 0)
    )
    return ToxicityModel(
        build_lexicon(), _calibrate(store(toxic_scans.union(clean_scans)))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` probability and the significant `toxic_passages`, with zero-based character offsets.

    Each row is scored independently, using only its text. Null or empty text scores like any text without evidence.
    """
    scanned_df = pack_original_columns(docs, scan=model.lexicon.scan(readable()))
    passages_df = scanned_df.select(
        "original", model.calibration.passages(F.col("scan")).alias("passages")
    )
    passages = F.col("passages")
    return restore_original_columns(
        passages_df,
        toxicity=model.calibration.probability(passages),
        toxic_passages=_filter_significant(passages),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity is below the threshold, unchanged."""
    scanned_df = pack_original_columns(docs, scan=model.lexicon.scan(readable()))
    calibration = model.calibration
    return restore_original_columns(
        scanned_df.where(
            calibration.probability(calibration.passages(F.col("scan"))) < threshold
        )
    )


def _tokens(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes. Stem hashes are bit-inverted so they don't collide with an identical short word."""
    return words.hashes().view(np.int64), ~words.hashes(_STEM_BYTES).view(np.int64)


def _filter_significant(passages: Column) -> Column:
    return F.filter(
        passages, lambda passage: passage.surprise >= -math.log(SIGNIFICANCE_LEVEL)
    )


def _evidence_score(passages: Column) -> Column:
    """Return log1p of the significant passages' total surprise, falling back to the best segment if there are none."""
    total_surprise = F.aggregate(
        _filter_significant(passages).surprise,
        F.lit(0.0),
        lambda acc, surprise: acc + surprise,
    )
    return F.log1p(F.greatest(total_surprise, F.array_max(passages.surprise)))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled documents and deduplicate them by text. Only ids are shuffled; texts stay in their partitions."""
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = select_id_and_text(docs)
    sampled_df = texts.join(
        materialize_for_join(bounded_sample(doc_labels, max_labelled)), "doc_id"
    )
    deduped_df = sampled_df.groupBy(F.xxhash64("text")).agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return texts.join(
        materialize_for_join(deduped_df.select("doc_id", "toxic")), "doc_id"
    ).select("text", "toxic")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per word, overall (`seen`) and in toxic documents (`toxic`)."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _COUNT_SLICE_BYTES):
            words = tokenize_alphanumeric(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].to_numpy()
            word_hashes, stem_hashes = _tokens(words)
            tokens, token_ids = np.unique(word_hashes, return_inverse=True)
            stems = np.empty_like(tokens)
            stems[token_ids] = stem_hashes
            token_ids, text_indices = np.divmod(
                distinct(
                    token_ids * len(labels) + lengths_to_parent_indices(words.counts)
                ),
                len(labels),
            )
            toxic_counts = np.bincount(
                token_ids[labels[text_indices] == 1], minlength=len(tokens)
            )
            yield pa.record_batch(
                {
                    "token": tokens,
                    "stem": stems,
                    "toxic": toxic_counts,
                    "seen": np.bincount(token_ids),
                }
            )


def _select_informative_tokens(examples: DataFrame) -> tuple[pd.DataFrame, float]:
    """Return counts for potentially informative tokens, including all words of such stems, and the toxic base rate."""
    partial_counts = examples.mapInArrow(
        _count_tokens, "token long, stem long, toxic long, seen long"
    )
    words, metrics = materialize_with_metrics(
        partial_counts.groupBy("token").agg(
            *map(
                F.expr,
                ("min(stem) AS stem", "sum(toxic) AS toxic", "sum(seen) AS seen"),
            )
        ),
        share=F.expr("(zeroifnull(sum(toxic)) + 1) / (zeroifnull(sum(seen)) + 2)"),
    )
    base_rate = metrics["share"]
    # An upper bound on the deviance in `_estimate_lexicon`, whichever single example is held out.
    n_docs = "greatest(seen - 1, toxic, 1)"
    deviance = f"""2 * (toxic * ln(toxic / ({n_docs} * {base_rate}D))
        + zeroifnull(({n_docs} - toxic) * ln(({n_docs} - toxic) / ({n_docs} * {1 - base_rate}D))))"""
    is_informative = F.expr(
        f"toxic >= {n_docs} * {_min_toxic_rate(base_rate)}D AND {deviance} >= {_MIN_Z_SCORE**2}"
    )
    capped_sums = (
        f"round(sum({name} * least(1, {_STEM_VOTES} / seen)), 3) AS {name}"
        for name in ("toxic", "seen")
    )
    stems = materialize_for_join(
        words.groupBy("stem").agg(*map(F.expr, capped_sums)).where(is_informative)
    )
    selected_words = words.join(
        stems.selectExpr("stem", "true AS wanted"), "stem", "left"
    ).where(is_informative | F.col("wanted"))
    counts = selected_words.drop("wanted").unionByName(
        stems.withColumn("token", F.col("stem"))
    )
    return counts.toArrow().to_pandas().set_index("token"), base_rate


def _min_toxic_rate(base_rate: float) -> float:
    """Return the minimum toxic rate for a token to be informative."""
    return 1 / (1 + (1 - base_rate) / base_rate * math.exp(-_MIN_LOG_ODDS))


def _estimate_lexicon(
    counts: pd.DataFrame, base_rate: float, prior: float, drift: float
) -> Lexicon:
    n_toxic = np.clip(counts.toxic, 0, counts.seen)
    deviance = 2 * sum(
        observed * np.log(observed.clip(1e-9) / (counts.seen.clip(1) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (counts.seen - n_toxic, 1 - base_rate),
        )
    )
    is_informative = (deviance >= _MIN_Z_SCORE**2) & (
        n_toxic >= counts.seen * _min_toxic_rate(base_rate)
    )
    stem_rates = ((n_toxic + prior * base_rate) / (counts.seen + prior))[is_informative]
    prior_rates = counts.stem.map(stem_rates).where(counts.stem != counts.index)
    rates = ((n_toxic + prior * prior_rates.fillna(base_rate)) / (counts.seen + prior))[
        is_informative | prior_rates.notna()
    ]
    log_odds = np.log(rates / (1 - rates)) - math.log(base_rate / (1 - base_rate))
    return Lexicon(rates.index, log_odds.to_numpy(float), drift)


def _calibrate(scans: DataFrame) -> Calibration:
    """Fit the extreme-value distribution to the clean examples' segments, then the logistic model to all examples."""
    n_words, n_segments, excess_score = (
        scans.where("toxic = 0")
        .selectExpr(
            "zeroifnull(sum(scan.n_words))",
            "zeroifnull(sum(size(scan.segments)))",
            f"zeroifnull(sum(aggregate(scan.segments, 0D, (total, one) -> total + one.log_odds - {_MIN_LOG_ODDS}D)))",
        )
        .first()
    )
    # A pseudocount of one segment keeps the fit finite. With no data it gives a decay of 1, as for true log-odds.
    calibration = Calibration(
        rate=(n_segments + 1) / (n_words + 1),
        decay=round((n_segments + 1) / (excess_score + 1), 9),
    )
    evidence_bins = scans.groupBy(
        F.round(_evidence_score(calibration.passages(F.col("scan"))), 2).alias(
            "evidence"
        )
    )
    histogram = np.array(
        sorted(evidence_bins.agg(F.sum("toxic"), F.count("*")).collect()), float
    ).reshape(-1, 3)
    if histogram[:, 1].sum() in (0, histogram[:, 2].sum()):
        return calibration
    intercept, slope = _fit_logistic(
        *histogram.T, start=np.array([calibration.intercept, calibration.slope])
    )
    return replace(
        calibration, intercept=float(intercept), slope=max(float(slope), 0.0)
    )


def _fit_logistic(
    evidence: np.ndarray, n_toxic: np.ndarray, n_docs: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps.

    A weak L2 penalty centred on `start` keeps the coefficients finite when the classes are separable.
    """
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = start
    l2 = 0.05
    for _ in range(200):
        fitted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_docs * fitted - n_toxic) + l2 * (weights - start)
        step = np.linalg.solve(
            features.T * (n_docs * fitted * (1 - fitted)) @ features + l2 * np.eye(2),
            gradient,
        )
        weights = weights - step / max(1.0, np.abs(step).max())
    return weights
