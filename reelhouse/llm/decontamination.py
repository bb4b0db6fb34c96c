"""Seed-and-extend detection of benchmark items in training documents, including edited copies.

1. A bitmap of the items' word n-grams prefilters the corpus, so the scan emits only likely matches.
2. Every n-gram shared by a document and an item, however frequent, is a seed that joins the item to a candidate passage.
3. Smith-Waterman alignment of the item with each candidate passage produces the final score. It is skipped only when
   an upper bound proves that the score is below the threshold.

Case and punctuation are ignored. A matched word scores 2; a substitution, insertion or deletion costs 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.arrays import extend_hash, iter_slices
from reelhouse.llm.frames import (
    select_id_and_text,
    join_salted,
    left_join_by_doc_id,
    pack_original_columns,
    salts_in_use,
    store,
    materialize_for_join,
    materialize_with_metrics,
    restore_original_columns,
)
from reelhouse.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    tokenize_alphanumeric,
    readable,
)

MATCH, PENALTY = 2, 1

# Approximate bitmap bits per n-gram, capped at 16 MB in total. Saturation adds false positives, never false negatives.
_FILTER_BITS_PER_NGRAM = 1024
_MAX_SCREEN_BITS = 1 << 27
_NGRAM_SCHEMA = "id long, gram long, place long, n_words long"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and seeding parameters for contamination detection.

    An alignment must score at least as much as an exact match of a fraction `share` of the item's words. That word
    count has a floor of `min_words` (or the item's length, if shorter) and is capped at `enough_words`.

    A document must share two seeds (n-grams of `seed_words` words) with an item, if the item has two. A match depends
    only on those two texts, not on the other documents or items.
    """

    share: float = 0.5
    min_words: int = 8
    enough_words: int = 50
    seed_words: int = 3

    def needed_words(self) -> str:
        """Return a SQL expression for the number of matched words required for an item of `n_words` words."""
        return f"least(greatest(n_words * {float(self.share)}D, least(n_words, {self.min_words})), {self.enough_words})"


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in the passage.

    Each cell packs its score into the high bits and its alignment's start into the low bits, avoiding a traceback.
    """
    scale = 1 << 32
    columns = np.arange(len(passage) + 1)
    gap_penalties = columns * (PENALTY * scale)
    row, best = columns, (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, -PENALTY * scale)
        row = np.maximum(row - PENALTY * scale, columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = score, start, end
    return best


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the best alignment's `score`, its `similarity` (1 for an exact match), and its
    `start` and `end` as zero-based character offsets in the document. Ties go to the last passage. Items with fewer
    than `seed_words` words never match, rows with a null id are ignored, and duplicate rows count once.
    """
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    distinct_items = (
        items.where("item_id IS NOT NULL")
        .select("item_id", readable().alias("item"))
        .distinct()
    )
    # A materialized surrogate key allows item ids of any type, and multiple texts per id.
    keyed_items = store(
        distinct_items.withColumn("item_no", F.monotonically_increasing_id())
    )
    item_ngrams, metrics = materialize_with_metrics(
        keyed_items.selectExpr("item_no AS id", "item AS text").mapInArrow(
            partial(_extract_ngrams, config.seed_words, None), _NGRAM_SCHEMA
        ),
        grams=F.count("*"),
    )
    extract_hits = partial(
        _extract_ngrams,
        config.seed_words,
        _build_bitmap_filter(item_ngrams, metrics["grams"]),
    )
    hits = store(
        texts.toDF("id", "text")
        .mapInArrow(extract_hits, _NGRAM_SCHEMA)
        .selectExpr("id AS doc_id", "gram", "place")
    )
    regions = store(_find_candidate_regions(hits, item_ngrams, config))

    candidate_items = (
        regions.groupBy("item_no")
        .agg(salts_in_use(["doc_id"]))
        .join(keyed_items, "item_no")
    )
    candidate_docs = texts.join(
        materialize_for_join(regions.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    passages = candidate_docs.join(
        join_salted(regions, candidate_items, ["item_no"], ["doc_id"]), "doc_id"
    ).selectExpr(
        "doc_id",
        "item_id",
        "item",
        "n_words",
        f"ceil({MATCH} * {config.needed_words()}) AS needed",
        "greatest(earliest - 2 * length(item), 0) AS origin",
        "substring(text, origin + 1, latest + 3 * length(item) - origin) AS passage",
    )
    schema = passages.selectExpr(
        "doc_id", "item_id", "n_words", "0L AS score", "0L AS start", "0L AS end"
    ).schema
    alignments = passages.mapInArrow(_align_candidates, schema).withColumn(
        "similarity", F.expr(f"score / ({MATCH} * n_words)")
    )
    best = alignments.groupBy("doc_id", "item_id").agg(
        F.expr("max(struct(score, similarity, start, end)) AS best")
    )
    return best.select("doc_id", "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a `contaminated` flag, a `leaked_items` count and the `closest_leak` (null if there is none) to every row."""
    leaks = (
        find_contamination(docs, items, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("leaks"),
            F.max(F.struct("similarity", "item_id", "start", "end")).alias("closest"),
        )
    )
    joined_df = left_join_by_doc_id(
        pack_original_columns(docs, doc_id=docs["doc_id"].cast("long")),
        materialize_for_join(leaks),
    )
    return restore_original_columns(
        joined_df,
        contaminated=F.col("leaks").isNotNull(),
        leaked_items=F.zeroifnull("leaks"),
        closest_leak=F.col("closest"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    packed_df = pack_original_columns(docs, doc_id=docs["doc_id"], text=docs["text"])
    return restore_original_columns(
        flag_contaminated(packed_df, items, config).where("NOT contaminated")
    )


def _build_bitmap_filter(item_ngrams: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each n-gram hash. Spark aggregates it; only the bitmap is collected."""
    num_bits = min(
        1 << max(count * _FILTER_BITS_PER_NGRAM, 64).bit_length(), _MAX_SCREEN_BITS
    )
    cells = (
        item_ngrams.groupBy(F.expr(f"int(pmod(gram, {num_bits}) div 64) AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(pmod(gram, 64)))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_ngrams(
    n: int, screen: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram hashes with their character offsets, filtered by the `screen` bitmap if one is given."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            words = tokenize_alphanumeric(batch["text"][chunk])
            ngrams = ngram_hashes(words.hashes(), n).view(np.int64)
            if screen is None:
                starts = np.arange(len(ngrams))
            else:
                starts = np.flatnonzero(
                    (
                        screen[(ngrams >> 3) & (len(screen) - 1)]
                        >> (ngrams.astype(np.uint8) & 7)
                    )
                    & 1
                )
            starts = starts[starts + n <= words.bounds[words.texts_of(starts) + 1]]
            text_indices = words.texts_of(starts)
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk].take(text_indices),
                    "gram": ngrams[starts],
                    "place": words.characters(text_indices, words.starts[starts]),
                    "n_words": words.counts[text_indices],
                }
            )


def _find_candidate_regions(
    hits: DataFrame, item_ngrams: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Estimate from the seeds where an item starts in a document, as character offsets `earliest` to `latest`."""
    salt_cols = ["doc_id", "place"]
    hit_salts = hits.groupBy("gram").agg(salts_in_use(salt_cols).alias("hit_salts"))
    item_salts = item_ngrams.groupBy("gram").agg(salts_in_use(["id"]))
    seeds = join_salted(
        item_ngrams, item_salts.join(hit_salts, "gram"), ["gram"], ["id"]
    ).selectExpr(
        "gram", "id AS item_no", "n_words", "place AS item_place", "hit_salts AS _salts"
    )

    # Seeds that imply nearby start offsets share one alignment. Assume about eight characters per word.
    matches = join_salted(hits, seeds, ["gram"], salt_cols).withColumn(
        "begin", F.expr("place - item_place")
    )
    regions = matches.groupBy(
        "doc_id", "item_no", "n_words", F.expr("floor(begin / (8 * n_words)) AS band")
    ).agg(
        F.min("begin").alias("earliest"),
        F.max("begin").alias("latest"),
        F.count("*").alias("seeds"),
    )
    shared_seed_count = F.sum("seeds").over(Window.partitionBy("doc_id", "item_no"))
    has_enough_seeds = (
        f"shared >= least(2, ceil({config.needed_words()}) - {config.seed_words} + 1)"
    )
    return (
        regions.withColumn("shared", shared_seed_count)
        .where(has_enough_seeds)
        .drop("band", "seeds", "shared")
    )


def _compute_score_upper_bounds(
    items: TokenizedTexts, passages: TokenizedTexts
) -> np.ndarray:
    """Return an upper bound on each pair's alignment score: that of the best passage span, ignoring word order."""
    item_hashes, passage_hashes = (
        extend_hash(
            words.hashes(),
            np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts),
        )
        for words in (items, passages)
    )
    word_scores = np.where(
        pc.is_in(passage_hashes, pa.array(item_hashes)), MATCH, -PENALTY
    )
    # Insert a penalty that no span can outscore before each passage, so spans never cross passage boundaries.
    prefix_sums = np.insert(
        word_scores, passages.bounds[:-1], -MATCH * passages.counts.max(initial=0)
    ).cumsum()
    starts = passages.bounds[:-1] + np.arange(len(passages.counts))
    return np.maximum.reduceat(prefix_sums - np.minimum.accumulate(prefix_sums), starts)


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the item-passage pairs whose alignment score is at least `needed`."""
    for batch in batches:
        for chunk in iter_slices(batch["passage"]):
            pairs = batch[chunk]
            items, passages = tokenize_alphanumeric(
                pairs["item"]
            ), tokenize_alphanumeric(pairs["passage"])
            item_words, passage_words = (
                np.split(words.hashes(), words.bounds[1:-1])
                for words in (items, passages)
            )
            min_scores = pairs["needed"].to_numpy()
            matches = []
            for row in np.flatnonzero(
                _compute_score_upper_bounds(items, passages) >= min_scores
            ):
                score, start, end = smith_waterman(item_words[row], passage_words[row])
                if score >= min_scores[row]:
                    matches.append(
                        (
                            row,
                            score,
                            passages.bounds[row] + start,
                            passages.bounds[row] + end - 1,
                        )
                    )
            rows, scores, first_words, last_words = (
                np.array(matches, np.int64).reshape(-1, 4).T
            )
            passage_offsets = pairs["origin"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    **{
                        name: pairs[name].take(rows)
                        for name in ("doc_id", "item_id", "n_words")
                    },
                    "score": scores,
                    "start": passage_offsets
                    + passages.characters(rows, passages.starts[first_words]),
                    "end": passage_offsets
                    + passages.characters(rows, passages.ends[last_words]),
                }
            )
