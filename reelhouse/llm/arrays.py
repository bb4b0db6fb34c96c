"""NumPy and Arrow helpers for ragged arrays, stored as contiguous segments of a flat array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process text in slices of roughly this many bytes to bound task memory and improve CPU cache locality.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first element and wherever the value changes."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative integer array.

    When each value and its index can be packed into one int64, sorting the packed keys is much faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    sorted_keys = np.sort(values << index_bits | np.arange(len(values)))
    inverse = np.empty_like(values)
    is_run_start = mark_run_starts(sorted_keys >> index_bits)
    inverse[sorted_keys & ((1 << index_bits) - 1)] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start] >> index_bits, inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hash(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element in its sequence."""
    return mix64(prefix_hashes * 0x9E3779B97F4A7C15 + element_hashes)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow ListArray from segment lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow StructArray from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array at text boundaries into slices of at most `slice_bytes` bytes plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_slices = -(-offsets[-1] // slice_bytes)
    starts = np.flatnonzero(
        mark_run_starts(offsets[:-1] * num_slices // max(offsets[-1], 1))
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `func` to slices of texts, marked nondeterministic so it runs once per row."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
