"""Find which of each document's keys also occur in other documents.

Shuffling one row per key would cost far more than the key itself. Instead, documents are hash
partitioned, each partition pre-aggregates its key counts, and the counts are shuffled as packed
binary, bucketed by key hash. A key has one count record per partition regardless of its frequency,
so no task receives all occurrences of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import GOLDEN_GAMMA, boundaries, concat_ranges
from smeltery.session import get_shuffle_partitions
from smeltery.sources.scratch import staged

# Target number of keys per partition, used to derive the partition count.
PART_KEYS = 400_000

_OCCURRENCE_FIELDS = [("key", "<i8"), ("first_id", "<i8"), ("position", "<i4")]
_KEY_COUNT_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("holders", "<i4"), ("several", "?")])
_SHARED_KEY_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("holders", "<i8")])


def pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with ``counts[i]`` consecutive values in row i."""
    offsets = pa.py_buffer(boundaries(counts) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a packed array and the number of values per row."""
    packed = packed.cast(pa.large_binary())
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    if not len(combined):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, content = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    values = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype=dtype))


def lookup_shared_keys(
    keys: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``shared`` and their matching records.

    Each record holds the minimum id with that key (``first_id``), the key's first ``position`` in
    that document, and its total occurrence count (``holders``).
    """
    build_keys, record_idx = shared["key"].copy(), np.full(len(keys), -1)
    probe_idx, build_idx, multiplier = (
        np.arange(len(keys)),
        np.arange(len(build_keys)),
        np.ones(1, np.uint64),
    )
    # Each slot holds one key. Keys evicted by a collision go into a new table with a different hash.
    while len(keys) and len(build_keys):
        bits, multiplier = len(build_keys).bit_length() + 1, multiplier * GOLDEN_GAMMA
        build_slots, probe_slots = (
            _hash_to_slots(arr, multiplier, bits) for arr in (build_keys, keys)
        )
        table = np.zeros(1 << bits, np.int32)
        has_collision = np.zeros(1 << bits, bool)
        table[build_slots] = np.arange(len(build_keys), dtype=np.int32)
        candidates = table.take(probe_slots).astype(np.int64)
        is_match = build_keys.take(candidates) == keys
        hits = np.flatnonzero(is_match)
        record_idx[probe_idx.take(hits)] = build_idx.take(candidates.take(hits))
        evicted = np.flatnonzero(table.take(build_slots) != np.arange(len(build_keys)))
        has_collision[build_slots[evicted]] = True
        retry = np.flatnonzero(has_collision.take(probe_slots) & ~is_match)
        keys, probe_idx, build_keys, build_idx = (
            keys[retry],
            probe_idx[retry],
            build_keys[evicted],
            build_idx[evicted],
        )
    found = np.flatnonzero(record_idx >= 0)
    return found, shared.take(record_idx[found])


def _hash_to_slots(keys: np.ndarray, multiplier: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * multiplier >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class SharedKeyPartitions:
    """Input rows and their packed shared-key records, both keyed by the ``part`` column."""

    rows: DataFrame
    shared: DataFrame

    def map(
        self,
        func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the rows and shared-key records of each partition that has both."""
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def map_partition(rows: pa.Table, shared: pa.Table) -> pa.Table:
            if not len(rows) or not len(shared):
                return empty_table
            return pa.Table.from_batches(
                func(_sort_by_id(rows), unpack(shared["packed"], _SHARED_KEY_DTYPE)[0])
            )

        cogrouped = self.rows.groupBy("part").cogroup(self.shared.groupBy("part"))
        return cogrouped.applyInArrow(map_partition, schema)


@contextmanager
def with_shared_keys(
    rows: DataFrame,
    size: Column,
    keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
) -> Iterator[SharedKeyPartitions]:
    """Find keys that occur under more than one ``id`` and stage them for the ``with`` block.

    ``rows`` should already be materialized. ``size`` estimates the number of keys (64-bit hashes)
    per row. ``keys_of`` returns a batch's keys in order, with the row index and position of each.
    """
    total_keys = rows.agg(F.sum(size)).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), int(total_keys // PART_KEYS) + 1
    )

    def count_keys(partition: pa.Table) -> pa.Table:
        batch = _sort_by_id(partition)
        keys, row_idx, position = keys_of(batch)
        ids = batch["id"].to_numpy()
        order, keys, bounds = _group_keys(keys)
        first_idx = order.take(bounds[:-1])
        occurrences = np.diff(bounds)
        first_id = ids.take(row_idx.take(first_idx))
        repeated = np.flatnonzero(occurrences > 1)
        is_shared = np.zeros(len(keys), bool)
        is_shared[repeated] = (
            ids[row_idx[order[bounds[repeated + 1] - 1]]] != first_id[repeated]
        )
        key_counts = to_records(
            _KEY_COUNT_DTYPE,
            keys,
            first_id,
            position.take(first_idx),
            occurrences,
            is_shared,
        )
        bucket, packed = _pack_by_group(
            key_counts, (keys >> 32 & 2**32 - 1) * num_partitions >> 32
        )
        partition_ids = np.full(len(bucket), batch["part"][0].as_py())
        return pa.table({"part": partition_ids, "bucket": bucket, "packed": packed})

    partitioned_df = rows.withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(num_partitions))
    )
    counts_df = partitioned_df.groupBy("part").applyInArrow(
        count_keys, "part bigint, bucket bigint, packed binary"
    )
    reduced_df = counts_df.groupBy("bucket").applyInArrow(
        _reduce_key_counts, "part bigint, packed binary"
    )
    with staged(reduced_df) as shared_df:
        yield SharedKeyPartitions(partitioned_df, shared_df)


def _sort_by_id(rows: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(rows.to_batches()).sort_by("id")


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable unsigned sort order, the distinct keys and their group boundaries."""
    # Packing the index into the low bits lets a plain sort replace argsort, which is much slower.
    keys, index_mask = (
        np.ascontiguousarray(keys).view(np.uint64),
        (1 << len(keys).bit_length()) - 1,
    )
    order = keys & ~np.uint64(index_mask)
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = order.view(np.int64)
    order &= index_mask
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        full_key_order = np.argsort(keys, kind="stable")
        order = order.take(full_key_order)
        keys = keys.take(full_key_order)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    bounds = np.flatnonzero(is_boundary)
    return order, keys.take(bounds[:-1]).view(np.int64), bounds


def _pack_by_group(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct group ids and their packed values. ``group_ids`` must be ascending."""
    counts = np.bincount(group_ids)
    return np.flatnonzero(counts), pack(values, counts[counts > 0])


def _reduce_key_counts(bucket: pa.Table) -> pa.Table:
    """Sum the partial counts per key and route shared keys back to their source partitions."""
    key_counts, row_lengths = unpack(bucket["packed"], _KEY_COUNT_DTYPE)
    order, keys, bounds = _group_keys(key_counts["key"])
    group_sizes = np.diff(bounds)
    shared = np.flatnonzero(
        (group_sizes > 1) | key_counts["several"].take(order.take(bounds[:-1]))
    )
    keys, group_sizes, record_idx = (
        keys[shared],
        group_sizes[shared],
        order[concat_ranges(bounds[shared], group_sizes[shared])],
    )
    key_counts = key_counts.take(record_idx)
    starts = boundaries(group_sizes)[:-1]
    ids = key_counts["first_id"].copy()
    key_idx = np.repeat(np.arange(len(keys)), group_sizes)
    first_id = np.minimum.reduceat(ids, starts)
    position = key_counts["position"][ids == first_id[key_idx]]
    occurrences = np.add.reduceat(key_counts["holders"].astype(np.int64), starts)
    shared_records = to_records(
        _SHARED_KEY_DTYPE, keys, first_id, position, occurrences
    )
    input_order = np.sort(record_idx << 32 | key_idx)
    source_rows = np.repeat(np.arange(len(row_lengths)), row_lengths).take(
        input_order >> 32
    )
    distinct_rows, packed = _pack_by_group(
        shared_records.take(input_order & 2**32 - 1), source_rows
    )
    return pa.table(
        {"part": bucket["part"].to_numpy()[distinct_rows], "packed": packed}
    )
