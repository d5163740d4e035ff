"""MinHash signatures for all sliding windows of a sequence, without enumerating each window.

In the Cartesian tree of a sequence of hashes, a node is the minimum of its subtree, which spans a
range of positions. That range is the node's *compact window*: every sliding window inside it that
includes the node has the node's hash as its MinHash. For sliding windows of length t, only about
2 / t of the nodes have a wide enough compact window. See Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from smeltery.llm.arrays import GOLDEN_GAMMA, mix64


class SignatureCells(NamedTuple):
    """Runs of ``count`` sliding windows, beginning at ``start``, that share a ``signature``.

    ``anchor`` is the position of their minimum under the first hash function.
    """

    signature: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def sliding_argmin(values: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of 32-bit values.

    This is the window's highest node in the Cartesian tree, with ties going to the leftmost value.
    Each step derives the argmin of a range from those of two ranges of half the length.
    """
    minima = values.astype(np.uint64) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    width = 1
    while width < length:
        step = min(width, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & np.uint64(2**32 - 1)).view(np.int64)


def compact_windows(
    values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node that is a window minimum, with the starts of its first and last windows.

    Sliding windows have the given ``length`` and never contain 0, the sequence separator. For 2-D
    input, the compact windows of all rows are intersected, giving one row of nodes per input row.
    """
    argmins = [sliding_argmin(row, length) for row in np.atleast_2d(values)]
    is_unchanged = np.zeros(len(argmins[0]) + 1, bool)
    is_unchanged[1:-1] = reduce(
        np.logical_and, (row[1:] == row[:-1] for row in argmins)
    )
    run_offsets = np.flatnonzero(~is_unchanged)
    valid_runs = np.flatnonzero(values.take(argmins[0].take(run_offsets[:-1])) != 0)
    first = run_offsets.take(valid_runs)
    last = run_offsets.take(valid_runs + 1) - 1
    nodes = np.array([row.take(first) for row in argmins])
    return nodes if values.ndim > 1 else nodes[0], first, last


def compute_signature_cells(
    tokens: np.ndarray, is_valid: np.ndarray, length: int, seeds: Sequence[int]
) -> SignatureCells:
    """Intersect the compact windows of several hash functions, one per seed.

    Each sliding window whose tokens are all marked ``is_valid`` belongs to exactly one cell. Two
    windows have the same signature if their MinHash values match under every hash function.
    """
    hashes = np.empty((len(seeds), len(tokens)), np.uint32)
    for row, seed in zip(hashes, seeds):
        row[:] = mix64(tokens, seed) >> np.uint64(32)
    hashes |= np.uint32(1)
    hashes[:, np.flatnonzero(~is_valid)] = 0
    argmins, first, last = compact_windows(hashes, length)
    signature = np.full(len(first), seeds[0], np.uint64)
    for nodes in argmins:
        signature = mix64(signature * GOLDEN_GAMMA + tokens.take(nodes))
    return SignatureCells(signature.view(np.int64), first, last - first + 1, argmins[0])


def sliding_jaccard(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of aligned sliding windows."""
    union_sizes = sliding_distinct_count(
        np.column_stack([left, right]).ravel(), 2 * length
    )[::2]
    total_sizes = sliding_distinct_count(left, length) + sliding_distinct_count(
        right, length
    )
    return (total_sizes - union_sizes) / union_sizes


def sliding_distinct_count(values: np.ndarray, length: int) -> np.ndarray:
    """Count distinct values per sliding window, as ``length`` minus the duplicates within it."""
    # Pack positions into the low bits so a single sort groups equal values in position order.
    mask = np.uint64((1 << (len(values) + length).bit_length()) - 1)
    sort_keys = values * GOLDEN_GAMMA
    sort_keys &= ~mask
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    candidates = np.flatnonzero(sort_keys[1:] - sort_keys[:-1] < length)
    earlier, later = (
        (sort_keys.take(idx) & mask).view(np.int64)
        for idx in (candidates, candidates + 1)
    )
    is_duplicate = values.take(earlier) == values.take(later)
    num_windows = max(len(values) - length + 1, 0)
    if not is_duplicate.any():
        return np.full(num_windows, length)
    # A duplicate counts from when it enters the window until its previous occurrence leaves.
    deltas = np.zeros(len(values) + length, np.int64)
    deltas[later[is_duplicate]] = 1
    deltas[earlier[is_duplicate] + length] -= 1
    return length - np.cumsum(deltas)[length - 1 :][:num_windows]
