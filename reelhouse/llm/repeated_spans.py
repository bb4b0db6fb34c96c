"""Passage-level deduplication using sliding sentence spans.

A span starts at every sentence. Spans are hashed and grouped by hash across the corpus, and the sentences of every
occurrence except the first are removed. The first occurrence is the one with the smallest document id, then the
smallest start offset.

When sentences are so long that a passage contains no span, as in transcripts and other unpunctuated text, word n-grams
("runs") are used instead. They are selected by winnowing (Schleimer et al., 2003), so all copies select the same ones.

A span already seen in its batch cannot be the first occurrence in the corpus, so only each batch's first occurrence is
shuffled by hash. This limits skew: even a passage that makes up a third of the corpus sends its task one row per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.arrays import mark_run_starts, distinct, iter_slices
from reelhouse.llm.frames import (
    select_id_and_text,
    left_join_by_doc_id,
    pack_original_columns,
    store,
    restore_original_columns,
)
from reelhouse.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    readable,
    tokenize_whitespace,
)

# Punctuation that ends a sentence, and closing punctuation that may follow it.
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
# Number of leading words hashed to rank a run during winnowing.
_RANKED_WORDS = 3


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings. A span covers `sentences` sentences, or more if needed to reach `min_words` words.

    The minimum length excludes short phrases that repeat by chance. Long sentences are unlikely to do so, so a span
    also ends at the first sentence boundary where it has at least `enough_words` words.

    A verbatim repeat of `passage_words` words is always detected, regardless of sentence boundaries: any window of that
    length that contains no span falls back to a run (word n-gram) about half as long.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence and a word, and enough_words may not be below min_words"
            )
        if self.run_words < self.min_words:
            raise ValueError("half of passage_words may not be below min_words")

    @property
    def run_words(self) -> int:
        """Run length in words, chosen so that runs from adjacent windows leave no gaps."""
        return self.passage_words // 2 + 1


def find_repeated_spans(docs: DataFrame, rule: SpanConfig = SpanConfig()) -> DataFrame:
    """Return the passages to remove: `doc_id`, zero-based character offsets `start` and `end`, and a `words` count.

    A sentence ends at a newline or at a word ending in `.`, `!` or `?`. Spans are compared by a 128-bit hash of their
    words, ignoring ASCII case and whitespace differences. Passages within a document do not overlap.
    """
    # Sorting keeps task retries deterministic and puts each span's earliest occurrence first within its batch.
    sorted_docs = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .sortWithinPartitions("doc_id", "text")
    )
    spans = sorted_docs.mapInArrow(
        partial(_hash_spans, rule),
        "digest binary, doc_id long, start int, end int, first_word int, end_word int",
    )
    # Duplicates found within a batch have a null digest; partition them by document to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("digest").isNull(), F.col("doc_id"))
    )
    ranked = spans.withColumn(
        "turn", F.rank().over(digest_window.orderBy("doc_id", "start"))
    )
    return _merge_overlaps(ranked.where("digest IS NULL OR turn > 1"))


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove the passages found by `find_repeated_spans` from `text`. All rows are kept, even if left empty.

    Adds `has_repeat`, `removed_words` and `removed` (passage offsets in the original text). Null texts and texts with
    no repeats are unchanged. Rows that share an id are treated as one document and have the same ranges removed. Rows
    with a null id cannot be ordered, so they are unchanged and cause no removals in other rows.
    """
    removals = store(
        find_repeated_spans(docs, rule)
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS removed"),
            F.expr("sum(words) AS removed_words"),
        )
    )
    with_removals = left_join_by_doc_id(
        pack_original_columns(docs, doc_id=docs["doc_id"].cast("long")), removals
    )
    has_repeat = F.col("removed").isNotNull()
    cleaned_text = F.arrow_udf(_remove_passages_batch, "string")(
        F.when(has_repeat, readable("original.text")), "removed"
    )
    return restore_original_columns(
        with_removals,
        text=F.coalesce(cleaned_text, "original.text"),
        has_repeat=has_repeat,
        removed_words=F.zeroifnull("removed_words"),
        removed=F.coalesce("removed", F.array()),
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
    )
    return (
        flagged.withColumn("passage", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.expr("min(start) AS start"),
            F.expr("max(end) AS end"),
            F.expr("max(end_word) - min(first_word) AS words"),
        )
        .drop("passage")
    )


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    is_boundary = np.ones(len(last_byte) + 1, bool)
    is_boundary[1:] = np.isin(last_byte, _SENTENCE_TERMINATORS) | (
        np.isin(last_byte, _CLOSING_PUNCTUATION)
        & np.isin(prev_byte, _SENTENCE_TERMINATORS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _sentence_spans(
    rule: SpanConfig, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word indices of each span."""
    bounds = _sentence_bounds(words)
    starts = bounds[:-1]
    end_sentences = np.clip(
        np.arange(len(starts)) + rule.sentences,
        np.searchsorted(bounds, starts + rule.min_words),
        np.searchsorted(bounds, starts + rule.enough_words),
    )
    ends = np.append(bounds, bounds[-1] + 1)[end_sentences]
    within_doc = ends <= words.bounds[words.texts_of(starts) + 1]
    return starts[within_doc], ends[within_doc]


def _select_minimizers(
    rule: SpanConfig,
    words: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the start word index of the lowest-ranked run in each window that contains none of the given spans.

    Spans touching a window's edge are ignored, because their boundaries depend on text outside the window.
    """
    positions = np.arange(len(hashes))
    window_starts = positions[
        positions + rule.passage_words <= np.repeat(words.bounds[1:], words.counts)
    ]
    next_ends = np.append(ends, len(hashes))[
        np.searchsorted(starts, window_starts, "right")
    ]
    uncovered_windows = window_starts[next_ends >= window_starts + rule.passage_words]
    if not len(uncovered_windows):
        return uncovered_windows
    # Pack the position into the low bits so that the minimum also gives the argmin, and ties go to the leftmost run.
    ranks = (
        ngram_hashes(hashes, min(_RANKED_WORDS, rule.run_words)).view(np.int64) << 32
    )
    ranks |= positions[: len(ranks)]
    min_ranks = sliding_window_view(
        ranks, len(ranks) - rule.passage_words + rule.run_words
    ).min(axis=0)
    return distinct(min_ranks[uncovered_windows] & 0xFFFFFFFF)


def _extract_spans(rule: SpanConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_whitespace(docs["text"])
    hashes, (starts, ends) = words.hashes(), _sentence_spans(rule, words)
    run_starts = _select_minimizers(rule, words, hashes, starts, ends)
    starts, ends = np.append(starts, run_starts), np.append(
        ends, run_starts + rule.run_words
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    doc_indices = words.texts_of(starts)
    hash_view = memoryview(hashes)
    digests = [
        xxhash.xxh3_128_digest(hash_view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    # Include trailing whitespace in each span.
    end_offsets = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.offsets[doc_indices + 1] - 1,
    )
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()),
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": pa.array(
                words.characters(doc_indices, words.starts[starts]), pa.int32()
            ),
            "end": pa.array(words.characters(doc_indices, end_offsets), pa.int32()),
            "first_word": pa.array(starts - words.bounds[doc_indices], pa.int32()),
            "end_word": pa.array(ends - words.bounds[doc_indices], pa.int32()),
        }
    )


def _hash_spans(
    rule: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all hashed spans. Duplicates of an earlier span in the same batch are merged and given a null digest."""
    for batch in batches:
        spans = pa.concat_batches(
            [
                _extract_spans(rule, batch[row_slice])
                for row_slice in iter_slices(batch["text"])
            ]
        )
        digest_codes = spans["digest"].dictionary_encode().indices.to_numpy()
        first_indices = np.unique(digest_codes, return_index=True)[1][digest_codes]
        doc_ids = spans["doc_id"].to_numpy()
        starts = spans["start"].to_numpy()
        is_duplicate = (doc_ids != doc_ids[first_indices]) | (
            starts != starts[first_indices]
        )
        yield spans.filter(~is_duplicate)
        yield _merge_spans_to_passages(spans.filter(is_duplicate))


def _merge_spans_to_passages(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive spans that each start within the previous span into a single row with a null digest."""
    doc_ids, starts, ends, end_words = (
        spans[name].to_numpy() for name in ("doc_id", "start", "end", "end_word")
    )
    is_passage_start = mark_run_starts(doc_ids)
    is_passage_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    first_indices = np.flatnonzero(is_passage_start)
    return pa.record_batch(
        {
            "digest": pa.nulls(len(first_indices), pa.binary()),
            "doc_id": doc_ids[first_indices],
            "start": starts[first_indices],
            "end": np.maximum.reduceat(ends, first_indices),
            "first_word": spans["first_word"].take(first_indices),
            "end_word": np.maximum.reduceat(end_words, first_indices),
        }
    )


def _remove_passages_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [text and _remove_passages(text, passages) for text, passages in pairs],
        texts.type,
    )


def _remove_passages(text: str, passages: list[dict]) -> str:
    """Remove the passages from the text, preserving a newline wherever a removal would otherwise join two lines."""
    segments, cursor = [], 0
    for passage in passages:
        preceding = text[cursor : passage["start"]]
        removed_text = text[passage["start"] : passage["end"]]
        joins_lines = (
            "\n" in removed_text
            and passage["end"] < len(text)
            and preceding.rstrip(" \t")[-1:] not in ("", "\n")
        )
        segments.append(preceding.rstrip(" \t") + "\n" if joins_lines else preceding)
        cursor = passage["end"]
    return "".join(segments) + text[cursor:]
