"""Small NumPy and Arrow helpers for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk, small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective hash to unsigned 64-bit values."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for multiplier in MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def boundaries(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(boundaries(lengths), pa.int32()), values)


def to_strings(texts: pa.Array) -> list[str]:
    """Decode non-null texts to Python strings. Invalid UTF-8, allowed by Spark, becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices of ``sizes`` that each sum to about ``target_size``."""
    starts = np.flatnonzero(np.diff(boundaries(sizes)[:-1] // target_size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of ``column``."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch[column]):
            yield batch[chunk_slice]
