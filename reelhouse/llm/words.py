"""Vectorized word tokenization and hashing, operating directly on UTF-8 bytes.

Words are compared by 64-bit hashes. The collision probability for a given pair of words is 5e-20.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    extend_hash,
    lengths_to_positions,
    mix64,
)

# Regular expression that matches the same words as `tokenize_whitespace`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def readable(text: Column | str = "text") -> Column:
    """Sanitize a text column: null becomes an empty string, and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `offsets[t]` and at word `bounds[t]`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_bytes` bytes if given."""
        lengths = self.ends - self.starts
        return _hash_ranges(
            self.data,
            self.starts,
            np.minimum(lengths, prefix_bytes) if prefix_bytes else lengths,
        )

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def characters(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.offsets[text_indices]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuations, byte_offsets)
            + np.searchsorted(continuations, text_starts)
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts), after="\n")
    return _tokenize_by_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and digits, so case and punctuation are ignored."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), after="\n")
    word_mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    codepoints = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    separator_offsets = lead_offsets[
        np.isin(
            codepoints,
            [cp for cp in np.unique(codepoints).tolist() if not chr(cp).isalnum()],
        )
    ]
    widths = 2 + (data[separator_offsets] >= 0xE0) + (data[separator_offsets] >= 0xF0)
    word_mask[np.repeat(separator_offsets, widths) + lengths_to_positions(widths)] = (
        False
    )
    return _tokenize_by_mask(data, offsets, word_mask)


def concat_text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and per-text offsets."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_string()).fill_null(""), suffix, separator
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int64, len(wrapped) + 1)
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full window of `n` consecutive words. Windows may cross text boundaries."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, n):
        ngrams = extend_hash(ngrams, hashes[shift : shift + count])
    return ngrams


def _tokenize_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks; most words fit in the first chunk."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = mix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    offsets = 8 + 8 * lengths_to_positions(n_extra_chunks)
    chunks = (
        uint64_view[starts[word_indices] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(chunks + mix64(offsets.view(np.uint64))),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes)
