"""Token counting for a unigram tokenizer, with the Viterbi forward pass memoized in a trie.

A unigram tokenizer splits each pre-token into the pieces with the highest total score. The best score of a prefix
doesn't depend on what follows it, so distinct pre-tokens are inserted into a trie whose nodes cache that forward score
and its piece count. Each shared prefix is computed once, and a word's token count is stored at its last node.

A pre-token is a word with its leading spaces and line feeds. One space is prepended to every text.
"""

import base64
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    iter_slices,
    to_struct_array,
    make_text_udf,
)
from reelhouse.llm.frames import pack_original_columns, store, restore_original_columns
from reelhouse.llm.words import readable, concat_text_bytes

# The trie is reset once it exceeds this many nodes (about 150 bytes each). This affects performance, not results.
MAX_TRIE_NODES = 200_000
# Bytes of text per slice. Pre-tokens are deduplicated within each slice.
_SLICE_BYTES = 16 << 20
# Byte fallback penalty, relative to the lowest piece score. Byte fallback handles text that no piece covers.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The log-probability of each piece, keyed by its UTF-8 bytes."""

    scores: Mapping[bytes, float]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model or a `.tiktoken` rank file.

        Unigram models provide their own scores. BPE models have only ranks, which are converted using Zipf's law.
        """
        if path.endswith(".tiktoken"):
            lines = map(bytes.split, Path(path).read_bytes().splitlines())
            return cls.from_ranks(
                {base64.b64decode(piece): int(rank) for piece, rank in lines}
            )
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(model.vocab_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            return cls.from_ranks({piece: rank for rank, piece in enumerate(scores)})
        return cls(scores)

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary where the piece with zero-based rank r has probability proportional to 1 / (r + 1)."""
        total = sum(1 / (rank + 1) for rank in ranks.values())
        return cls(
            {piece: -math.log((rank + 1) * total) for piece, rank in ranks.items()}
        )

    def endings(self) -> dict[bytes, float]:
        """Return scores for all piece suffixes and single bytes. Multi-byte suffixes that aren't pieces score -inf."""
        fallback_score = min(self.scores.values(), default=0.0) - _FALLBACK_PENALTY
        suffixes = {
            piece[start:]: -math.inf
            for piece in self.scores
            for start in range(1, len(piece))
        }
        return (
            suffixes
            | {bytes([byte]): fallback_score for byte in range(256)}
            | dict(self.scores)
        )


class ForwardTrie:
    """A trie of pre-tokens. Each node stores the score and piece count of its prefix's best segmentation."""

    def __init__(self, endings: dict[bytes, float]):
        self._endings = endings
        self._children: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]

    def __len__(self) -> int:
        return len(self._scores)

    def insert(self, pretoken: bytes) -> int:
        """Insert a pre-token, creating any missing nodes, and return its token count."""
        node, path, children = 0, [0], self._children
        for byte in pretoken:
            edge = node << 8 | byte
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._grow(pretoken, path)
            path.append(node)
        return self._counts[node]

    def _grow(self, pretoken: bytes, path: list[int]) -> int:
        """Create the next node on `path` by choosing the best final piece. Ties go to the longer piece."""
        best_score = -math.inf
        predecessor = 0
        end = len(path)
        for start in range(end - 1, -1, -1):
            score = self._endings.get(pretoken[start:end])
            if score is None:
                break
            score += self._scores[path[start]]
            if score >= best_score:
                best_score, predecessor = score, path[start]
        self._scores.append(best_score)
        self._counts.append(self._counts[predecessor] + 1)
        return len(self._scores) - 1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` to every row; both are 0 for a null or empty text.

    Rows are processed independently, so ids and duplicate rows don't matter and no shuffle is needed.
    """
    count_fn = partial(_count_tokens_per_text, vocabulary.endings(), trie_nodes)
    count_udf = make_text_udf(
        count_fn, "struct<n_pretokens long, n_tokens long>", _SLICE_BYTES
    )
    counted_df = pack_original_columns(docs, counts=count_udf(readable()))
    return restore_original_columns(
        counted_df,
        n_pretokens=F.col("counts.n_pretokens"),
        n_tokens=F.col("counts.n_tokens"),
    )


def build_pretoken_table(
    docs: DataFrame, vocabulary: Vocabulary, trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Break down corpus token usage by distinct `pretoken`, with its `occurrences` and `n_tokens`.

    Pre-tokens are range-partitioned, so words with a common prefix share a trie across the whole corpus.
    """
    partial_counts = docs.select(readable().alias("text")).mapInArrow(
        _count_pretoken_occurrences, "pretoken string, occurrences long"
    )
    totals = store(
        partial_counts.groupBy("pretoken").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    add_counts = partial(_add_token_counts, vocabulary.endings(), trie_nodes)
    return totals.orderBy("pretoken").mapInArrow(
        add_counts, "pretoken string, occurrences long, n_tokens long"
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offsets into it."""
    is_nonempty = pc.greater(pc.binary_length(texts), 0)
    data, offsets = concat_text_bytes(texts.filter(is_nonempty), before=" ")
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] & ~is_separator[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, *map(pa.py_buffer, (starts, data))]
    )
    return (
        pretokens,
        np.searchsorted(starts, offsets)[lengths_to_offsets(np.asarray(is_nonempty))],
    )


def _count_tokens_per_pretoken(
    endings: dict[bytes, float], trie_nodes: int, pretokens: pa.Array
) -> np.ndarray:
    """Count the tokens in each pre-token. Sorted insertion means a trie reset loses almost no prefix sharing."""
    order = pc.sort_indices(pretokens).to_numpy()
    trie = ForwardTrie(endings)
    counts = np.zeros(len(order), np.int64)
    for index, pretoken in zip(
        order.tolist(), pretokens.take(order).to_numpy(zero_copy_only=False)
    ):
        if len(trie) > trie_nodes:
            trie = ForwardTrie(endings)
        counts[index] = trie.insert(pretoken)
    return counts


def _count_tokens_per_text(
    endings: dict[bytes, float], trie_nodes: int, texts: pa.Array
) -> pa.Array:
    pretokens, offsets = _pretokenize(texts)
    encoded = pretokens.dictionary_encode()
    counts = _count_tokens_per_pretoken(endings, trie_nodes, encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    return to_struct_array(
        n_pretokens=np.diff(offsets),
        n_tokens=np.diff(lengths_to_offsets(counts)[offsets]),
    )


def _count_pretoken_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            counts = _pretokenize(batch["text"][row_slice])[0].value_counts()
            yield pa.record_batch(
                {
                    "pretoken": counts.field(0).cast(pa.string()),
                    "occurrences": counts.field(1),
                }
            )


def _add_token_counts(
    endings: dict[bytes, float], trie_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _count_tokens_per_pretoken(
            endings, trie_nodes, batch["pretoken"].cast(pa.large_binary())
        )
        yield batch.append_column("n_tokens", pa.array(counts))
