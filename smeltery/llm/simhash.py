"""Group near-duplicate documents whose SimHash fingerprints are within Hamming distance 3.

Each fingerprint gets about 21 blocking keys. A key combines one of its 16-bit quarters with the
index of a Golay codeword near the next 23 bits, wrapping around. With three differing bits, there
is always an identical quarter whose following segment contains at most two of them. Fingerprints
within distance 3 therefore always share a key, while other pairs collide about once in two
million. Fingerprints that share a key are shuffled to the same bucket and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from smeltery.llm import golay
from smeltery.llm.arrays import to_byte_strings, chunk_slices
from smeltery.llm.frames import left_join_lookup, text_or_empty, unique_column_name
from smeltery.operators.graph import (
    EDGES_PER_TASK,
    local_connected_components,
    connected_components,
)
from smeltery.session import eager_shuffle_cleanup, get_shuffle_partitions
from smeltery.sources.scratch import materialize
from smeltery.workers import ship_library

HASH_SEED = 42
MAX_DISTANCE = 3
QUARTER_BITS = 16

# Buckets with more distinct fingerprints are split. This bounds the work without losing matches.
MAX_BUCKET_ROWS = 2048


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return only ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its minimum id, and the document with that id is marked as kept.

    Null and empty texts have fingerprint 0, which is matched like any other. Texts are never
    truncated, and duplicate rows are preserved. A row with a null id joins its component but cannot
    supply its id, so it is kept only if all ids in the component are null. Empty input returns an
    empty result.
    """
    return _assign_components(docs, shingle_words, max_distance, bucket_rows).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, preserving the input schema.

    The row with the minimum id is kept. Ties are broken by a hash of the text.
    """
    kept_df = _assign_components(
        docs, shingle_words, max_distance, MAX_BUCKET_ROWS
    ).where("kept")
    temp_col = unique_column_name(docs, "_kept")
    row_key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    canonical_df = kept_df.groupBy("root", "doc_id").agg(
        F.struct("doc_id", F.min("version").alias("version")).alias(temp_col),
        (F.count("*") > 1).alias("repeated"),
    )
    canonical_df = materialize(canonical_df.select(temp_col, "repeated"))

    def get_matching_docs(keys_df: DataFrame) -> DataFrame:
        return docs.join(keys_df.select(temp_col), row_key == F.col(temp_col), "semi")

    unique_df = get_matching_docs(canonical_df.where("NOT repeated"))
    if canonical_df.where("repeated").isEmpty():
        return unique_df
    row_number = F.row_number().over(Window.partitionBy(row_key).orderBy("doc_id"))
    ranked_df = get_matching_docs(canonical_df.where("repeated")).withColumn(
        temp_col, row_number
    )
    return unique_df.union(ranked_df.where(F.col(temp_col) == 1).drop(temp_col))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's fingerprint (``bits``), text hash (``version``) and component ``root``."""
    spark = docs.sparkSession
    ship_library(spark)

    @F.arrow_udf("bigint")
    def simhash(batch: pa.Array) -> pa.Array:
        texts = (
            text
            for chunk in chunk_slices(batch)
            for text in to_byte_strings(batch[chunk])
        )
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    hash_cols = F.xxhash64("text").alias("version"), simhash(text_or_empty()).alias(
        "bits"
    )
    with eager_shuffle_cleanup(spark):
        fingerprints_df = materialize(docs.select("doc_id", *hash_cols))
        # Deduplicate fingerprints so that exact duplicates are processed only once.
        distinct_df = materialize(
            fingerprints_df.groupBy("bits").agg(F.min("doc_id").alias("least"))
        )
        roots_df = connected_components(
            find_near_duplicate_links(distinct_df, max_distance, bucket_rows)
        )

        def with_root(df: DataFrame) -> DataFrame:
            return left_join_lookup(df, "bits", roots_df).withColumn(
                "root", F.coalesce("root", "bits")
            )

        groups = with_root(distinct_df).groupBy("root")
        component_ids_df = materialize(groups.agg(F.min("least").alias("component_id")))
    assigned_df = left_join_lookup(with_root(fingerprints_df), "root", component_ids_df)
    return assigned_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def find_near_duplicate_links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges that connect distinct ``bits`` just as all pairs within ``max_distance`` would."""
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_rows < 8:
        raise ValueError(
            f"The distance is 0 to {MAX_DISTANCE}, and a bucket holds 8 rows or more"
        )
    buckets_df = _split_skewed_buckets(_golay_keys(fingerprints_df), bucket_rows)
    num_partitions = get_shuffle_partitions(fingerprints_df.sparkSession)
    sorted_df = buckets_df.repartition(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    return sorted_df.mapInArrow(
        partial(_verify_bucket_pairs, max_distance), "node bigint, root bigint"
    )


def _low_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND((1 << num_bits) - 1)


def _golay_keys(fingerprints_df: DataFrame) -> DataFrame:
    """Explode ``bits`` by blocking ``key``. ``rest`` holds the bits outside the key's quarter."""
    shifts = F.explode(F.lit(list(range(0, 64, QUARTER_BITS)))).alias("shift")
    rotated = F.expr("shiftrightunsigned(bits, shift) | shiftleft(bits, 64 - shift)")
    quarters_df = fingerprints_df.select("bits", shifts).withColumns(
        {
            "quarter": _low_bits(rotated, QUARTER_BITS),
            "rest": F.shiftrightunsigned(rotated, QUARTER_BITS),
        }
    )
    codewords = golay.nearby_codeword_indices(_low_bits(F.col("rest"), golay.WORD_BITS))
    keyed_df = quarters_df.withColumn("codeword", F.explode(codewords))
    return keyed_df.select(
        F.xxhash64("shift", "quarter", "codeword").alias("key"), "bits", "rest"
    )


def _split_skewed_buckets(keyed_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Split hot keys into subkeys until no key has more than ``bucket_rows`` rows.

    When the remaining bits are divided into four bands, near-duplicates match on at least one, so
    each band becomes a subkey. In the worst case, splitting stops once too few bits remain to fill
    a bucket.
    """
    completed_dfs = []
    remaining_bits = 64 - QUARTER_BITS
    while True:
        hot_keys_df = materialize(
            keyed_df.groupBy("key").count().where(F.col("count") > bucket_rows)
        )
        if hot_keys_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, keyed_df).select(
                "key", "bits"
            )
        completed_dfs.append(keyed_df.join(hot_keys_df, "key", "anti"))
        band_bits = remaining_bits // (MAX_DISTANCE + 1)
        rest = F.col("rest")
        subkeys = []
        for start in range(0, (MAX_DISTANCE + 1) * band_bits, band_bits):
            key = F.xxhash64(
                "key", F.lit(start), _low_bits(F.shiftright(rest, start), band_bits)
            )
            next_rest = F.shiftleft(
                F.shiftright(rest, start + band_bits), start
            ) + _low_bits(rest, start)
            subkeys.append(F.struct(key.alias("key"), "bits", next_rest.alias("rest")))
        keyed_df = materialize(
            keyed_df.join(hot_keys_df, "key", "semi").select(
                F.inline(F.array(*subkeys))
            )
        )
        remaining_bits -= band_bits


def _verify_bucket_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and reduce the matches to local connected components."""
    for keys, bits in _iter_complete_buckets(batches):
        remaining_in_bucket = (
            np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
        )
        row_idx = np.arange(len(keys))
        edges = []
        num_buffered = 0
        for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
            row_idx = row_idx[remaining_in_bucket[row_idx] >= offset]
            distances = np.bitwise_count(
                (bits[row_idx] ^ bits[row_idx + offset]).view(np.uint64)
            )
            matches = row_idx[distances <= max_distance]
            edges.append((bits[matches], bits[matches + offset]))
            if (num_buffered := num_buffered + len(matches)) > EDGES_PER_TASK:
                edges = [local_connected_components(*np.hstack(edges))]
                num_buffered = 0
        if edges:
            yield pa.record_batch(
                list(local_connected_components(*np.hstack(edges))), ["node", "root"]
            )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch key-sorted rows into arrays of keys and bits without splitting any bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["key"].to_numpy(), batch["bits"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer
