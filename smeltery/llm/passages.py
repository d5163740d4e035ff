"""Remove passages that are exact or near duplicates of a passage in an earlier document.

A *window* is ``min_words`` consecutive words, represented as the set of its word shingles.

1. Compact windows give each run of windows (a *cell*) one signature per LSH band.
2. Each cell is matched with the first cell that has the same signature, so a passage that occurs
   in a million documents costs a million comparisons.
3. Matches between two documents at the same offset are merged into intervals across bands.
   Intervals that overlap at different offsets are packed into one row, called a *bundle*.
4. The words of a bundle are fetched once, and each window is verified by exact Jaccard similarity.
5. Windows that fail verification against the first cell may still equal each other. They are
   grouped by digest, so no exact duplicate is missed.
6. Windows that are not yet fully removed may match a later cell. Probing their rarest shingles
   finds every cell that could be similar enough, and these are verified until one matches or none
   remain. For a common shingle, sources are prefiltered on the window's rarer endpoint shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    boundaries,
    chunk_slices,
    iter_chunks,
    to_list_array,
    concat_ranges,
    mix64,
    slices_by_size,
    to_strings,
)
from smeltery.llm.compact_windows import (
    SignatureCells,
    sliding_distinct_count,
    compute_signature_cells,
    sliding_jaccard,
)
from smeltery.llm.frames import left_join_lookup, select_id_and_text, text_or_empty
from smeltery.llm.shared_keys import (
    SharedKeyPartitions,
    lookup_shared_keys,
    pack,
    to_records,
    unpack,
    with_shared_keys,
)
from smeltery.llm.sieve import sieve
from smeltery.llm.words import TokenizedTexts, hash_shingles
from smeltery.session import eager_shuffle_cleanup
from smeltery.sources.scratch import materialize, staged
from smeltery.workers import ship_library

# Size in bytes of the hash that represents each word during verification.
_WORD_BYTES = 4
# Long matches are verified in pieces of about PIECE_WORDS words. Long documents are fetched in
# blocks, which overlap so that every piece fits within a single block.
PIECE_WORDS = 512
BLOCK_WORDS = 4096
# Maximum number of bands whose cells are staged in scratch space at a time.
BANDS_PER_PASS = 3
# The documents containing a shingle are verified in batches that grow by this factor.
BATCH_GROWTH = 32
# Shingles above this document frequency are common, and are prefiltered by rarer ones if possible.
COMMON_DOC_FREQUENCY = 1024
# Size of the prefilter bitmap sent to tasks, which emit only the shingles whose slot is set.
_PREFILTER_SLOTS = 2**20
# Approximate total number of candidate words verified per chunk.
_VERIFY_CHUNK_WORDS = 128 * 1024

_CANDIDATE_DTYPE = np.dtype([("shift", "<i4"), ("start", "<i4"), ("end", "<i4")])
_WINDOW_DTYPE = np.dtype([("digest", "<i8"), ("start", "<i4")])
_BUNDLE_SCHEMA = """id bigint, source_id bigint, start int, end int, source_start int, source_end int,
    size bigint, candidates binary"""
_POSTING_SCHEMA = "source_id bigint, shingle bigint, position int, repetitive boolean"
_PROBE_SCHEMA = """id bigint, version bigint, shingle bigint, only_repetitive boolean, holders bigint,
    anchor bigint, start bigint, end bigint, gates array<bigint>"""
_PASSAGES_TYPE = (
    "array<struct<start int, end int, source_id bigint, similarity double>>"
)
_VERIFICATION_SCHEMA = (
    f"id bigint, version bigint, passages {_PASSAGES_TYPE}, unlike binary"
)
_SPAN_SCHEMA = (
    "id bigint, version bigint, start int, end int, source_id bigint, similarity double"
)
_SPAN_COLUMNS = "id", "version", "start", "end", "source_id", "similarity"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Duplicate thresholds and LSH parameters for the passage search.

    Two windows with similarity s collide in a band with probability ``s ** hashes_per_band``. With
    the defaults, that is 99.8% across all bands at s = 0.8. Longer passages get many such chances.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 6
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle has between two words and a whole stretch")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def length(self) -> int:
        """Number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def drift(self) -> int:
        """Maximum offset, in words, that insertions can introduce between two similar windows."""
        return math.floor(
            self.length * (1 - self.min_similarity) / (1 + self.min_similarity)
        )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    A window is a duplicate if it is similar enough to a window of that document, which must also
    contain its first and last shingle. Words are split on whitespace and compared
    case-insensitively. Duplicates within a single document are kept.

    Adds ``removed_words`` and ``passages``. Each passage has its ``start`` and ``end`` as word
    offsets into the original text, the smallest ``source_id`` it was verified against, and its
    minimum ``similarity``.

    Null, empty and short texts are unchanged, and long texts are searched without truncation. Rows
    with the same id are not compared with each other. Rows with a null id have no ordering and are
    unchanged. Empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = select_id_and_text(docs)
    with eager_shuffle_cleanup(spark):
        candidates = _find_candidates(texts, search)
        with staged(_build_word_hash_blocks(texts, candidates, search)) as word_blocks:
            pairs = _with_bundle_words(candidates, word_blocks)
            with staged(
                pairs.mapInArrow(partial(_verify_bundles, search), _VERIFICATION_SCHEMA)
            ) as verdicts:
                duplicates = _find_duplicate_passages(verdicts, search)
            with staged(
                _build_candidate_regions(candidates, word_blocks, duplicates, search)
            ) as regions:
                duplicates = _add_later_source_matches(
                    duplicates, regions, word_blocks, search
                )

    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("id"), _text_version(text_or_empty())
    )
    joined = left_join_lookup(docs, join_key, duplicates)
    affected_text = F.when(F.col("passages").isNotNull(), F.col("text")).otherwise("")
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        affected_text, F.col("passages.start"), F.col("passages.end")
    )
    return joined.withColumns(
        {
            "text": F.when(F.col("passages").isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "removed_words": F.coalesce("removed_words", F.lit(0)),
            "passages": F.coalesce("passages", F.array().cast(_PASSAGES_TYPE)),
        }
    )


def _text_version(text: Column) -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(text).alias("version")


def _find_candidates(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the bundles of candidate passages, merged across all bands."""
    seeds = (
        np.arange(search.bands * search.hashes_per_band)
        .reshape(search.bands, -1)
        .tolist()
    )
    pass_results = []
    for first_band in range(0, search.bands, BANDS_PER_PASS):
        pack_bands = partial(
            _pack_cells, search, seeds[first_band : first_band + BANDS_PER_PASS]
        )
        with staged(
            texts.mapInArrow(pack_bands, "id bigint, size bigint, cells binary")
        ) as packed:
            with with_shared_keys(
                packed, F.col("size"), partial(_unpack_signatures, search)
            ) as partitions:
                pass_results.append(
                    materialize(
                        partitions.map(
                            partial(_match_signatures, search), _BUNDLE_SCHEMA
                        )
                    )
                )
    partitioned = _partition_by_pair(reduce(DataFrame.union, pass_results))
    return materialize(
        partitioned.mapInArrow(partial(_merge_bundles, search), _BUNDLE_SCHEMA)
    )


def _cell_dtype(search: PassageSearchConfig) -> np.dtype:
    offset_dtype = np.min_scalar_type(search.length).newbyteorder("<")
    fields = {
        "signature": "<i8",
        "start": "<i4",
        "count": offset_dtype,
        "to_anchor": offset_dtype,
    }
    return np.dtype(list(fields.items()))


def _pack_cells(
    search: PassageSearchConfig,
    seeds: list[list[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each text's ``cells`` for these bands into one value, far cheaper to store than rows."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(to_strings(chunk["text"]), keep_punctuation=True)
        shingles = hash_shingles(words.hashes, search.shingle_words)
        is_valid = words.text[: len(shingles)] == words.text[search.shingle_words - 1 :]
        band_cells = [
            compute_signature_cells(shingles, is_valid, search.length, band)
            for band in seeds
        ]
        cells = SignatureCells(*map(np.concatenate, zip(*band_cells)))
        text_idx = words.text[cells.start]
        fields = (
            cells.signature,
            words.place(cells.start),
            cells.count,
            cells.anchor - cells.start,
        )
        sorted_cells = to_records(_cell_dtype(search), *fields).take(
            np.argsort(text_idx, kind="stable")
        )
        counts = np.bincount(text_idx, minlength=len(chunk))
        ids = chunk["id"].filter(counts > 0)
        counts = counts[counts > 0]
        yield pa.record_batch(
            {"id": ids, "size": counts, "cells": pack(sorted_cells, counts)}
        )


def _unpack_signatures(
    search: PassageSearchConfig, texts: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the signature, row index and anchor position of each cell in the batch."""
    cells, counts = unpack(texts["cells"], _cell_dtype(search))
    row = np.repeat(np.arange(len(texts)), counts)
    return cells["signature"].copy(), row, cells["start"] + cells["to_anchor"]


def _match_signatures(
    search: PassageSearchConfig, texts: pa.RecordBatch, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge cells whose signature occurs in multiple documents into candidate passages.

    Each gets the first such document as ``source_id``, and the ``shift`` in words that aligns them.
    """
    cells, counts = unpack(texts["cells"], _cell_dtype(search))
    shared_idx, key_stats = lookup_shared_keys(cells["signature"].copy(), shared)
    cells = cells.take(shared_idx)
    ids = np.repeat(texts["id"].to_numpy(), counts)[shared_idx]
    start = cells["start"].astype(np.int64)
    source_id = key_stats["first_id"].copy()
    shift = key_stats["position"] - start - cells["to_anchor"]
    end = start + cells["count"] + (search.min_words - 1)
    non_self_idx = np.flatnonzero((ids != source_id) | (shift != 0))
    yield _build_bundles(
        search, *(array[non_self_idx] for array in (ids, source_id, shift, start, end))
    )


def _group_intervals(
    start: np.ndarray, end: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by group and start, and where each contiguous run begins in it."""
    order = np.lexsort((start, *reversed(group_keys)))
    is_new_group = np.zeros(len(order), bool)
    for key in group_keys:
        is_new_group[1:] |= np.diff(key[order]) != 0
    # Offset each group so that intervals from different groups never touch.
    group_offset = np.cumsum(is_new_group) << 32
    prev_max_end = np.maximum.accumulate(np.append(-1, group_offset + end[order]))[:-1]
    return order, np.flatnonzero(group_offset + start[order] > prev_max_end)


def _build_bundles(
    search: PassageSearchConfig,
    ids: np.ndarray,
    source_id: np.ndarray,
    shift: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.RecordBatch:
    """Merge same-shift matches into ``candidates``, and bundle overlapping or adjacent ones.

    A bundle covers the word range ``[start, end)`` and is compared with the source range
    ``[source_start, source_end)``. Its ``size`` is the total word count of its candidates.
    """
    alignment_key = (start.astype(np.int64) // PIECE_WORDS << 32) + shift
    order, run_starts = _group_intervals(
        start, end - (search.min_words - 1), ids, source_id, alignment_key
    )
    end = np.maximum.reduceat(end[order], run_starts)
    ids, source_id, shift, start = (
        array[order[run_starts]] for array in (ids, source_id, shift, start)
    )

    source_piece = np.maximum(start + shift - search.drift, 0) // PIECE_WORDS
    piece_key = (start.astype(np.int64) // PIECE_WORDS << 32) + source_piece
    order, run_starts = _group_intervals(start, end, ids, source_id, piece_key)
    shift, start, end = (array[order].astype(np.int32) for array in (shift, start, end))
    candidates = to_records(_CANDIDATE_DTYPE, shift, start, end)
    return pa.record_batch(
        {
            "id": ids[order[run_starts]],
            "source_id": source_id[order[run_starts]],
            "start": start[run_starts],
            "end": np.maximum.reduceat(end, run_starts),
            "source_start": np.minimum.reduceat(start + shift, run_starts)
            - search.drift,
            "source_end": np.maximum.reduceat(end + shift, run_starts) + search.drift,
            "size": np.add.reduceat(end - start, run_starts, dtype=np.int64),
            "candidates": pack(candidates, np.diff(run_starts, append=len(order))),
        }
    )


def _partition_by_pair(df: DataFrame) -> DataFrame:
    """Repartition and sort so that rows with the same document piece and source are adjacent.

    If a batch boundary splits a group, some windows are verified twice, with the same result.
    """
    partition_key = F.xxhash64("id", "source_id", F.expr(f"start div {PIECE_WORDS}"))
    partitioned = df.withColumn("pair", partition_key).repartition("pair")
    return partitioned.sortWithinPartitions("pair").drop("pair")


def _merge_matches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for matches in batches:
        yield _build_bundles(search, *(column.to_numpy() for column in matches.columns))


def _merge_bundles(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundles in iter_chunks(batches, "candidates"):
        candidates, counts = unpack(bundles["candidates"], _CANDIDATE_DTYPE)
        pair_ids = (
            np.repeat(bundles[name].to_numpy(), counts) for name in ("id", "source_id")
        )
        yield _build_bundles(
            search, *pair_ids, *(candidates[name] for name in _CANDIDATE_DTYPE.names)
        )


def _assign_islands(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Assign an ``island`` id to each run of overlapping or adjacent ``[start, end)`` intervals."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "island", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    return flagged.withColumn("island", F.sum("island").over(window_spec))


def _build_word_hash_blocks(
    texts: DataFrame, candidates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return one row per ``block`` of hashed ``words`` for each document in a candidate pair."""
    width = BLOCK_WORDS + PIECE_WORDS + 2 * (search.min_words + search.drift)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts.of(to_strings(chunk["text"]), keep_punctuation=True)
            hashes32 = np.split(
                (words.hashes >> np.uint64(32)).astype("<u4"), words.first[1:-1]
            )
            counts = np.diff(words.first) // BLOCK_WORDS + 1
            text_idx, block_idx = np.repeat(
                np.arange(len(chunk)), counts
            ), concat_ranges(0 * counts, counts)
            packed = [
                hashes32[t][b * BLOCK_WORDS :][:width].tobytes()
                for t, b in zip(text_idx, block_idx)
            ]
            key_columns = chunk.select(["id", "version"]).take(text_idx).columns
            yield pa.record_batch(
                [*key_columns, block_idx, packed], ["id", "version", "block", "words"]
            )

    candidate_ids = candidates.select(F.explode(F.array("id", "source_id")).alias("id"))
    candidate_texts = _semi_join_ids(texts, candidate_ids).distinct()
    versioned = candidate_texts.select("*", _text_version(F.col("text")))
    return versioned.mapInArrow(
        hash_words, "id bigint, version bigint, block bigint, words binary"
    )


def _semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    ids = materialize(ids.distinct())
    return sieve(df, ids, "id").join(ids, "id", "semi")


def _fetch_word_range(
    df: DataFrame, blocks: DataFrame, id_col: str, start: Column, end: Column
) -> DataFrame:
    """Join each ``version`` of the document in ``id_col``, with its ``words`` in this range."""
    keyed = df.withColumns(
        {"owner": F.col(id_col), "block": F.floor(start / BLOCK_WORDS)}
    )
    offset = start % BLOCK_WORDS * _WORD_BYTES
    word_range = F.substring("words", offset + 1, (end - start) * _WORD_BYTES)
    joined = keyed.join(blocks.withColumnRenamed("id", "owner"), ["owner", "block"])
    return joined.withColumn("words", word_range).drop("owner", "block")


def _with_bundle_words(bundles: DataFrame, word_blocks: DataFrame) -> DataFrame:
    """Add each bundle's ``words`` and ``source_words``, clipped to the bounds of each text."""
    clipped_start = F.greatest("source_start", F.lit(0))
    with_source = _fetch_word_range(
        bundles, word_blocks, "source_id", clipped_start, F.col("source_end")
    )
    # Both joins use the same word block columns, so Spark shuffles the blocks only once.
    with_source = with_source.withColumnsRenamed(
        {"version": "source_version", "words": "source_words"}
    )
    return _fetch_word_range(
        with_source, word_blocks, "id", F.col("start"), F.col("end")
    )


def _verify_bundles(
    search: PassageSearchConfig,
    batches: Iterator[pa.RecordBatch],
    *,
    only_repeats: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield any duplicate ``passages`` and unmatched window digests (``unlike``) per bundle."""
    hash_coeffs = mix64(np.arange(search.min_words, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for chunk_slice in slices_by_size(
            batch["size"].to_numpy(), _VERIFY_CHUNK_WORDS
        ):
            bundles = batch[chunk_slice]
            target, sizes = unpack(bundles["words"], "<u4")
            target = target.astype(np.uint64)
            row = np.repeat(np.arange(len(bundles)), sizes)
            position = concat_ranges(bundles["start"].to_numpy(), sizes)
            target_idx, similarity = _score_candidate_windows(
                search, bundles, target, sizes
            )
            is_duplicate = similarity >= search.min_similarity

            min_scores = np.full(len(target), np.inf)
            np.minimum.at(
                min_scores, target_idx[is_duplicate], similarity[is_duplicate]
            )
            matched = np.flatnonzero(min_scores < np.inf)
            source_id = bundles["source_id"].to_numpy()[row[matched]]
            span_row, spans = _merge_windows_into_spans(
                search, row[matched], position[matched], source_id, min_scores[matched]
            )

            unmatched = np.zeros(len(target), bool)
            unmatched[target_idx[~is_duplicate]] = not only_repeats
            unmatched = np.flatnonzero(unmatched)
            padded = np.append(target, np.zeros(search.min_words, np.uint64))
            digest = (
                sliding_window_view(padded, search.min_words)[unmatched] @ hash_coeffs
            )
            unmatched_windows = to_records(
                _WINDOW_DTYPE, digest.view(np.int64), position[unmatched]
            )
            count_per_row = partial(np.bincount, minlength=len(bundles))
            verdicts = pa.record_batch(
                {
                    "id": bundles["id"],
                    "version": bundles["version"],
                    "passages": to_list_array(
                        pa.record_batch(spans).to_struct_array(),
                        count_per_row(span_row),
                    ),
                    "unlike": pack(unmatched_windows, count_per_row(row[unmatched])),
                }
            )
            yield verdicts.filter(
                count_per_row(span_row) + count_per_row(row[unmatched]) > 0
            )


def _score_candidate_windows(
    search: PassageSearchConfig,
    bundles: pa.RecordBatch,
    target: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate window's index in the bundles' ``target`` words, and its similarity."""
    candidates, counts = unpack(bundles["candidates"], _CANDIDATE_DTYPE)
    row = np.repeat(np.arange(len(bundles)), counts)
    bundle_start = bundles["start"].to_numpy()[row]
    start = candidates["start"] - bundle_start
    end = np.minimum(candidates["end"] - bundle_start, sizes[row])
    n_windows = np.maximum(end - start - search.min_words + 1, 0)
    target_idx = concat_ranges(boundaries(sizes)[row] + start, n_windows)

    source, base_offsets = _flatten_source_words(bundles)
    is_cross_doc = (bundles["source_id"].to_numpy() != bundles["id"].to_numpy())[row]
    source_start = base_offsets[row] + candidates["start"] + candidates["shift"]
    source_idx = concat_ranges(source_start, n_windows * is_cross_doc)
    mask = np.repeat(is_cross_doc, n_windows)
    similarity = np.zeros(len(target_idx))
    similarity[mask] = _window_similarity(
        target, source, target_idx[mask], source_idx, search
    )
    return target_idx, similarity


def _flatten_source_words(bundles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bundles' zero-padded source words, and the offset where each text would start."""
    start, end = (bundles[name].to_numpy() for name in ("source_start", "source_end"))
    word_hashes, sizes = unpack(bundles["source_words"], "<u4")
    offsets = boundaries(end - start)
    source = np.zeros(offsets[-1], np.uint64)
    base_offsets = offsets[:-1] - start
    source[concat_ranges(base_offsets + np.maximum(start, 0), sizes)] = (
        word_hashes.astype(np.uint64)
    )
    return source, base_offsets


def _window_similarity(
    target: np.ndarray,
    source: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return the Jaccard similarity of each pair of windows at ``target_idx`` and ``source_idx``.

    The score is 0 if the first or last shingle is missing from the source. Otherwise, a window that
    extends a few words past a duplicate would cause those words to be removed too.
    """
    target = hash_shingles(target, search.shingle_words)
    source = hash_shingles(source, search.shingle_words)
    similarity = np.zeros(len(target_idx))
    anchored = np.arange(len(target_idx))
    length = search.length
    for end in (0, length - 1):
        hits = np.flatnonzero(
            _occurs_within_drift(
                target.take(target_idx + end), source, source_idx + end, search.drift
            )
        )
        anchored = anchored[hits]
        target_idx = target_idx[hits]
        source_idx = source_idx[hits]
    similarity[anchored] = 1

    # Only anchored windows that differ from their source need a set comparison.
    left, right, offsets = _align_windows(
        target, source, target_idx, source_idx, length
    )
    cum_mismatches = boundaries(left != right)
    inexact = np.flatnonzero(cum_mismatches[offsets + length] > cum_mismatches[offsets])
    left, right, offsets = _align_windows(
        target, source, target_idx[inexact], source_idx[inexact], length
    )
    similarity[anchored[inexact]] = sliding_jaccard(left, right, length)[offsets]
    return similarity


def _occurs_within_drift(
    values: np.ndarray, source: np.ndarray, source_idx: np.ndarray, drift: int
) -> np.ndarray:
    """Return whether each value occurs in ``source`` within ``drift`` of ``source_idx``."""
    is_match = source.take(source_idx) == values
    misses = np.flatnonzero(~is_match)
    values = values[misses]
    scan_start = source_idx[misses] - drift
    found = np.zeros(len(misses), bool)
    for step in range(2 * drift + 1):
        found |= source[step:].take(scan_start) == values
    is_match[misses] = found
    return is_match


def _align_windows(
    target: np.ndarray,
    source: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Return the aligned target and source shingles, and each window pair's offset into them."""
    steps = np.full(len(target_idx), length)
    gaps = np.diff(target_idx)
    overlap = (gaps == np.diff(source_idx)) & (0 < gaps) & (gaps < length)
    steps[:-1][overlap] = gaps[overlap]
    target_positions = concat_ranges(target_idx, steps)
    source_positions = target_positions + np.repeat(source_idx - target_idx, steps)
    return (
        target.take(target_positions),
        source.take(source_positions),
        boundaries(steps)[:-1],
    )


def _merge_windows_into_spans(
    search: PassageSearchConfig,
    row: np.ndarray,
    start: np.ndarray,
    source_id: np.ndarray,
    similarity: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Merge contiguous windows, sorted by row and start, and return the row indices and spans."""
    run_starts = np.flatnonzero(
        np.diff((row + 1 << 32) + start, prepend=0) > search.min_words
    )
    return row[run_starts], {
        "start": start[run_starts].astype(np.int32),
        "end": (np.maximum.reduceat(start, run_starts) + search.min_words).astype(
            np.int32
        ),
        "source_id": np.minimum.reduceat(source_id, run_starts),
        "similarity": np.minimum.reduceat(similarity, run_starts),
    }


def _unpack_digests(verdicts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the digest, row index and start position of each unmatched window."""
    windows, counts = unpack(verdicts["unlike"], _WINDOW_DTYPE)
    row = np.repeat(np.arange(len(verdicts)), counts)
    return windows["digest"].copy(), row, windows["start"].copy()


def _find_exact_duplicates(
    search: PassageSearchConfig, verdicts: pa.RecordBatch, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of unmatched windows that exactly duplicate one in an earlier document."""
    digest, row, start = _unpack_digests(verdicts)
    shared_idx, key_stats = lookup_shared_keys(digest, shared)
    has_earlier = key_stats["first_id"] < verdicts["id"].to_numpy()[row[shared_idx]]
    idx = shared_idx[has_earlier]
    source_id = key_stats["first_id"][has_earlier]
    span_row, spans = _merge_windows_into_spans(
        search, row[idx], start[idx], source_id, np.ones(len(idx))
    )
    yield pa.record_batch(
        {name: verdicts[name].take(span_row) for name in ("id", "version")} | spans
    )


def _find_duplicate_passages(
    verdicts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Combine the verified passages with exact duplicates found among the unmatched windows."""
    verified = verdicts.select("id", "version", F.inline("passages"))
    unmatched = verdicts.select("id", "version", "unlike").where(F.length("unlike") > 0)
    with with_shared_keys(
        unmatched, F.length("unlike") / _WINDOW_DTYPE.itemsize, _unpack_digests
    ) as partitions:
        exact_duplicates = partitions.map(
            partial(_find_exact_duplicates, search), _SPAN_SCHEMA
        )
        return materialize(_aggregate_passages(verified.union(exact_duplicates)))


def _aggregate_passages(spans: DataFrame) -> DataFrame:
    """Merge spans into ``passages`` and count ``removed_words`` for each document version."""
    islands = _assign_islands(spans, "id", "version").groupBy("id", "version", "island")
    passages = islands.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
        F.min("similarity").alias("similarity"),
    )
    per_version = passages.groupBy("id", "version").agg(
        F.sum(F.col("end") - F.col("start")).alias("removed_words"),
        F.array_sort(F.collect_list(F.struct(*_SPAN_COLUMNS[2:]))).alias("passages"),
    )
    return per_version.select(
        F.struct("id", "version").alias("row"), "removed_words", "passages"
    )


def _flag_unresolved_intervals(
    intervals: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Flag as ``unsettled`` the intervals not fully covered by the passages found so far."""
    start, end = F.col("start"), F.col("end")
    is_covered = F.exists(
        "passages", lambda passage: (passage.start <= start) & (end <= passage.end)
    )
    joined = intervals.join(
        duplicates.select("row.*", "passages"), ["id", "version"], "left"
    )
    return joined.withColumn("unsettled", ~is_covered.eqNullSafe(True))


def _build_candidate_regions(
    candidates: DataFrame,
    word_blocks: DataFrame,
    duplicates: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return the ``words`` of each document ``region`` covered by candidates, padded by the drift.

    ``cuts`` holds the passages found in the region so far.
    """
    pieces = candidates.selectExpr(
        "id", f"start div {PIECE_WORDS} AS piece", "start", "end"
    )
    islands = _assign_islands(pieces, "id", "piece").groupBy("id", "piece", "island")
    intervals = islands.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    start = F.greatest(F.col("start") - search.drift, F.lit(0))
    end = F.col("end") + search.drift
    overlapping = F.filter(
        "passages", lambda passage: (passage.start < end) & (start < passage.end)
    )
    regions = _flag_unresolved_intervals(
        _fetch_word_range(intervals, word_blocks, "id", start, end), duplicates
    ).withColumns(
        {
            "region": start.cast("int"),
            "cuts": F.coalesce(overlapping, F.array().cast(_PASSAGES_TYPE)),
        }
    )
    valid_regions = regions.where(F.length("words") >= search.min_words * _WORD_BYTES)
    return valid_regions.select("id", "version", "region", "words", "unsettled", "cuts")


def _extract_region_shingles(
    search: PassageSearchConfig, regions: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the hash, row index and position in the text of each shingle in the regions."""
    hashes, sizes = unpack(regions["words"], "<u4")
    counts = sizes - search.shingle_words + 1
    shingles = hash_shingles(hashes.astype(np.uint64), search.shingle_words)
    row = np.repeat(np.arange(len(regions)), counts)
    position = concat_ranges(regions["region"].to_numpy(), counts).astype(np.int32)
    return (
        shingles[concat_ranges(boundaries(sizes)[:-1], counts)].view(np.int64),
        row,
        position,
    )


def _count_distinct_shingles(
    shingle: np.ndarray, row: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct shingles in the window at each position, or 0 where no window starts."""
    sliding_counts = sliding_distinct_count(shingle.view(np.uint64), length)
    n_distinct = np.zeros(len(shingle), np.int32)
    n_distinct[: len(sliding_counts)] = sliding_counts * (
        row[: len(sliding_counts)] == row[length - 1 :]
    )
    return n_distinct


def _filter_source_candidates(
    shingle: np.ndarray,
    row: np.ndarray,
    shared_idx: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Filter ``shared_idx`` to positions in a window that could reach the similarity threshold.

    Shingles unique to one document put an upper bound on a window's similarity. Shingles outside
    the region are unknown, so they are assumed to be shared.
    """
    length = search.length
    padded_idx = np.arange(len(row)) + (row + 1) * length
    unshared = np.zeros(padded_idx[-1] + length, np.int64)
    unshared[padded_idx] = shingle
    unshared[padded_idx[shared_idx]] = 0
    n_unshared = sliding_distinct_count(unshared.view(np.uint64), length) - 1
    cum_eligible = boundaries((length - n_unshared) / length >= search.min_similarity)
    return shared_idx[
        cum_eligible[padded_idx[shared_idx] + 1]
        > cum_eligible[padded_idx[shared_idx] + 1 - length]
    ]


def _build_source_postings(
    search: PassageSearchConfig, regions: pa.RecordBatch, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield candidate source postings. A region is ``repetitive`` if a window repeats a shingle."""
    shingle, row, position = _extract_region_shingles(search, regions)
    n_distinct = _count_distinct_shingles(shingle, row, search.length)
    repetitive = np.zeros(len(regions), bool)
    repetitive[row[(n_distinct > 0) & (n_distinct < search.length)]] = True
    idx = _filter_source_candidates(
        shingle, row, lookup_shared_keys(shingle, shared)[0], search
    )
    yield pa.record_batch(
        {
            "source_id": regions["id"].take(row[idx]),
            "shingle": shingle[idx],
            "position": position[idx],
            "repetitive": repetitive[row[idx]],
        }
    )


def _find_shared_positions(
    search: PassageSearchConfig, regions: pa.RecordBatch, shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the shingles that also occur in an earlier document.

    Returns each one's row, position, window distinct count, document frequency, hash and index
    among all shingles, followed by the full shingle array. The distinct count is 0 unless a window
    that is not yet fully removed starts at that position.
    """
    shingle, row, position = _extract_region_shingles(search, regions)
    n_distinct = _count_distinct_shingles(shingle, row, search.length)
    counts_by_region = np.split(n_distinct, np.flatnonzero(np.diff(row)) + 1)
    starts = regions["region"].to_pylist()
    passages = regions["cuts"].to_pylist()
    for region_counts, region_start, region_passages in zip(
        counts_by_region, starts, passages
    ):
        for passage in region_passages:
            start = passage["start"] - region_start
            end = passage["end"] - region_start - search.min_words + 1
            region_counts[max(start, 0) : max(end, 0)] = 0
    shared_idx, key_stats = lookup_shared_keys(shingle, shared)
    has_earlier = key_stats["first_id"] < regions["id"].to_numpy()[row[shared_idx]]
    idx = shared_idx[has_earlier]
    doc_freq = key_stats["holders"][has_earlier]
    return (
        row[idx],
        position[idx].astype(np.int64),
        n_distinct[idx],
        doc_freq,
        shingle[idx],
        idx,
        shingle,
    )


def _select_rarest_shingles(
    search: PassageSearchConfig,
    regions: pa.RecordBatch,
    shared_positions: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    """Select the probe shingles, each covering the windows in the word range ``[start, end)``.

    Uses prefix filtering: if a similar window can lack at most k of a window's shingles, it must
    contain one of any k + 1. The rarest are selected, and those absent from earlier documents need
    no lookup. A repetitive source adds fewer shingles to the union, so it can lack a few more.
    """
    threshold = search.min_similarity
    length = search.length
    row, position, n_distinct, doc_freq, shingle, shared_idx, _ = shared_positions
    position_key = (row << 32) + position

    # Keep windows with both endpoints shared and enough shared shingles between them.
    last = np.minimum(
        np.searchsorted(position_key, position_key + length - 1), len(position_key) - 1
    )
    first = np.flatnonzero(
        (n_distinct > 0) & (position_key[last] == position_key + length - 1)
    )
    first = first[(last[first] - first + 1) / n_distinct[first] >= threshold]
    sizes = last[first] - first + 1
    offsets = boundaries(sizes)

    # Sort their shared positions by window, then by ascending document frequency.
    freq_order = np.lexsort((shingle, doc_freq))
    window = np.repeat(np.arange(len(first)), sizes)
    freq_rank = np.argsort(freq_order)[concat_ranges(first, sizes)]
    idx = freq_order[np.sort(window << 32 | freq_rank) & (2**32 - 1)]
    cum_distinct = np.cumsum(shingle[idx] != np.roll(shingle[idx], 1))
    max_overlap = cum_distinct[offsets[1:] - 1][window] - cum_distinct + 1
    set_size = n_distinct[first][window]
    in_prefix = max_overlap / set_size >= threshold
    idx, window, max_overlap, set_size = (
        idx[in_prefix],
        window[in_prefix],
        max_overlap[in_prefix],
        set_size[in_prefix],
    )

    only_repetitive = max_overlap / (set_size + length - max_overlap) < threshold
    start = position[first][window]
    probe_key = 2 * idx + only_repetitive
    earliest, latest = (
        np.unique(keys, return_index=True)[1] for keys in (probe_key, probe_key[::-1])
    )
    idx, n_windows = idx[earliest], start[::-1][latest] - start[earliest] + 1
    is_common = (doc_freq[idx] > COMMON_DOC_FREQUENCY) & ~only_repetitive[earliest]
    prefilters = _build_probe_prefilters(
        search,
        shared_positions,
        shared_idx[first[window[earliest]]],
        n_windows * is_common,
        doc_freq[idx],
    )
    return pa.record_batch(
        {
            **{name: regions[name].take(row[idx]) for name in ("id", "version")},
            "shingle": shingle[idx],
            "only_repetitive": only_repetitive[earliest],
            "holders": doc_freq[idx],
            "anchor": position[idx],
            "start": start[earliest],
            "end": start[::-1][latest] + search.min_words,
            "gates": prefilters,
        }
    )


def _build_probe_prefilters(
    search: PassageSearchConfig,
    shared_positions: tuple[np.ndarray, ...],
    first_window: np.ndarray,
    n_windows: np.ndarray,
    probe_doc_freq: np.ndarray,
) -> pa.ListArray:
    """Return, per probe, the rarer endpoint of each of ``n_windows`` windows from ``first_window``.

    A source must contain both endpoint shingles of a window, and therefore one of these. The list
    is empty unless their total document frequency is at most half that of the probe's shingle.
    """
    *_, shared_doc_freq, _, shared_idx, shingle = shared_positions
    doc_freq = np.zeros(len(shingle), np.int64)
    doc_freq[shared_idx] = shared_doc_freq
    endpoints = concat_ranges(first_window, n_windows)
    endpoints += (search.length - 1) * (
        doc_freq[endpoints + search.length - 1] < doc_freq[endpoints]
    )
    is_selective = (
        2 * np.diff(boundaries(doc_freq[endpoints])[boundaries(n_windows)])
        <= probe_doc_freq
    )
    return to_list_array(
        shingle[endpoints[np.repeat(is_selective, n_windows)]], n_windows * is_selective
    )


def _generate_probes(
    search: PassageSearchConfig, regions: pa.RecordBatch, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield probes for unresolved windows, with each shingle's document frequency (``holders``)."""
    for chunk in iter_chunks([regions], "words"):
        yield _select_rarest_shingles(
            search, chunk, _find_shared_positions(search, chunk, shared)
        )


def _find_probed_postings(
    partitions: SharedKeyPartitions, probes: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the postings that match a probe, each with its verification order (``turn``)."""
    probe_keys = probes.groupBy("shingle", "only_repetitive", "holders").agg(
        F.max("id").alias("last")
    )
    postings = sieve(
        partitions.map(partial(_build_source_postings, search), _POSTING_SCHEMA),
        probes,
        "shingle",
    )
    # Use a shuffle hash join: postings must not be sorted, or broadcast based on their packed size.
    matched = postings.join(probe_keys.hint("shuffle_hash"), "shingle")
    eligible = matched.where("source_id < last AND (repetitive OR NOT only_repetitive)")
    return eligible.select(
        "shingle", "only_repetitive", "source_id", "position", _probe_round()
    )


def _probe_round() -> Column:
    return F.pmod(F.xxhash64("source_id"), F.col("holders")).alias("turn")


def _find_prefilter_documents(
    probes: DataFrame, word_blocks: DataFrame, search: PassageSearchConfig
) -> DataFrame | None:
    """Pair each prefilter shingle (``gate``), if any, with every document that contains it."""
    prefilters = probes.select(F.explode("gates").alias("gate")).distinct()
    slots = (
        prefilters.select(F.pmod("gate", F.lit(_PREFILTER_SLOTS)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    if not len(slots):
        return None
    bitmap = np.bincount(slots, minlength=_PREFILTER_SLOTS) > 0

    def filter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in iter_chunks(batches, "words"):
            shingle, row, _ = _extract_region_shingles(search, blocks)
            idx = np.flatnonzero(bitmap[shingle % len(bitmap)])
            yield pa.record_batch(
                {"gate": shingle[idx], "source_id": blocks["id"].take(row[idx])}
            )

    blocks = word_blocks.where(F.length("words") >= search.shingle_words * _WORD_BYTES)
    regions = blocks.withColumn("region", F.col("block") * BLOCK_WORDS)
    bitmap_hits = regions.mapInArrow(filter_shingles, "gate bigint, source_id bigint")
    return materialize(bitmap_hits.join(prefilters, "gate", "semi").distinct())


def _join_probes_to_sources(
    probes: DataFrame,
    postings: DataFrame,
    prefilter_docs: DataFrame | None,
    round_range: tuple[int, int],
) -> DataFrame:
    """Join probes to their postings within ``round_range``, applying prefilters where present."""
    batch = postings.where(F.col("turn").between(*round_range))
    join_keys = ["shingle", "only_repetitive"]
    direct_matches = (
        probes.where(F.size("gates") == 0).drop("gates").join(batch, join_keys)
    )
    if prefilter_docs is None:
        return direct_matches
    exploded = probes.withColumn("gate", F.explode(F.array_distinct("gates"))).drop(
        "gates"
    )
    prefiltered = exploded.join(prefilter_docs, "gate").where(
        _probe_round().between(*round_range)
    )
    return direct_matches.unionByName(
        prefiltered.drop("gate").distinct().join(batch, [*join_keys, "source_id"])
    )


def _add_later_source_matches(
    duplicates: DataFrame,
    regions: DataFrame,
    word_blocks: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Add duplicates of cells that are not the first occurrence of their signature.

    The postings and word blocks that the probes need are staged once, and batches read only those.
    """
    word_count = F.length("words") / _WORD_BYTES
    with with_shared_keys(
        regions, word_count, partial(_extract_region_shingles, search)
    ) as partitions:
        unresolved = SharedKeyPartitions(
            partitions.rows.where("unsettled"), partitions.shared
        )
        probes = materialize(
            unresolved.map(partial(_generate_probes, search), _PROBE_SCHEMA)
        )
        if probes.isEmpty():
            return duplicates
        postings = materialize(_find_probed_postings(partitions, probes, search))
    candidate_ids = probes.select("id").union(postings.select("source_id")).distinct()
    with staged(word_blocks.join(candidate_ids, "id", "semi")) as candidate_blocks:
        return _verify_probes_in_batches(
            duplicates, probes, postings, candidate_blocks, search
        )


def _verify_probes_in_batches(
    duplicates: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    word_blocks: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Verify the probes' windows against their sources, and add the matches to ``duplicates``.

    A window is no longer probed once it is removed, so large clusters of near duplicates resolve
    after only a few sources.
    """
    batch_start, batch_end = 0, BATCH_GROWTH
    prefilter_docs = _find_prefilter_documents(probes, word_blocks, search)
    while not probes.isEmpty():
        hits = _join_probes_to_sources(
            probes, postings, prefilter_docs, (batch_start, batch_end - 1)
        )
        earlier_hits = hits.where("source_id < id")
        matches = earlier_hits.selectExpr(
            "id", "source_id", "position - anchor", "start", "end"
        )
        bundles = _partition_by_pair(matches).mapInArrow(
            partial(_merge_matches, search), _BUNDLE_SCHEMA
        )
        with staged(bundles) as candidates:
            pairs = _with_bundle_words(candidates, word_blocks)
            verified = pairs.mapInArrow(
                partial(_verify_bundles, search, only_repeats=True),
                _VERIFICATION_SCHEMA,
            )
            combined = duplicates.select("row.*", "passages").union(
                verified.drop("unlike")
            )
            duplicates = materialize(
                _aggregate_passages(
                    combined.select("id", "version", F.inline("passages"))
                )
            )
        batch_start = batch_end
        batch_end = batch_end * BATCH_GROWTH
        remaining = _flag_unresolved_intervals(
            probes.where(F.col("holders") > batch_start), duplicates
        )
        probes = materialize(remaining.where("unsettled").select(probes.columns))
    return duplicates


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the ``[start, end)`` word ranges and their trailing whitespace from each text."""
    cleaned_texts = []
    for chunk_slice in chunk_slices(texts):
        originals = to_strings(texts[chunk_slice])
        words = TokenizedTexts.of(originals, keep_punctuation=True)
        rows = zip(
            originals, starts[chunk_slice].to_pylist(), ends[chunk_slice].to_pylist()
        )
        for text_idx, (text, span_starts, span_ends) in enumerate(rows):
            if span_starts:
                first, last = words.first[text_idx : text_idx + 2]
                offsets = np.append(words.start[first:last], len(text))
                retained_ranges = zip(
                    [0, *offsets[span_ends]], [*offsets[span_starts], len(text)]
                )
                text = "".join(text[start:end] for start, end in retained_ranges)
            cleaned_texts.append(text)
    return pa.array(cleaned_texts, pa.string())
