"""Test tokenization, hashing and array packing against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.arrays import unique_with_inverse, iter_slices
from reelhouse.llm.exchange import pack, unpack
from reelhouse.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbZ9_ \t\n\x0b\x1c.«éÉ中🙂\0", max_size=40),
    min_size=1,
    max_size=6,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode_words(words):
    flat_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@deterministic_settings
@given(TEXTS)
def test_whitespace_tokens_and_hashes(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [words_of(text) for text in texts]
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@deterministic_settings
@given(TEXTS)
def test_alphanumeric_tokens_and_offsets(texts):
    words = tokenize_alphanumeric(pa.array(texts, pa.string()))
    matches_per_text = [
        list(re.finditer(r"[^\W_]+", (text or "").lower())) for text in texts
    ]
    assert decode_words(words) == [
        [match[0] for match in matches] for matches in matches_per_text
    ]
    char_offsets = words.characters(
        words.texts_of(np.arange(len(words.starts))), words.starts
    )
    assert char_offsets.tolist() == [
        match.start() for matches in matches_per_text for match in matches
    ]


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "12345678" + "x" * 8 + "y" * 8
    ]
    texts += ["12345678" + "y" * 8 + "x" * 8, "a", "a\0"]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes())) == len(texts)


@deterministic_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1), max_size=20))
def test_unique_with_inverse_returns_sorted_values_and_indices(values):
    unique_values, inverse = unique_with_inverse(np.array(values, np.int64))
    assert (
        unique_values.tolist() == sorted(set(values))
        and unique_values[inverse].tolist() == values
    )


def test_slices_cover_all_texts_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    assert (
        sum(
            (texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 20)),
            [],
        )
        == EDGE_CASE_TEXTS * 3
    )
    assert list(iter_slices(texts[:0])) == []


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=9))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
