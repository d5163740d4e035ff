"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *window* is a word n-gram. A *spaced seed* is a hash of a window under a fixed mask that ignores
some positions. Benchmark and corpus windows are joined on their seeds, and each candidate match
is verified word by word. The masks are lossless: no overlap within the tolerance is missed.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import iter_chunks, to_list_array, mix64, to_strings
from smeltery.llm.frames import left_join_lookup, text_or_empty
from smeltery.llm.words import TokenizedTexts
from smeltery.sources.scratch import materialize, staged
from smeltery.workers import ship_library

# The Bloom filter has one 64-bit cell per benchmark seed, up to this limit of 32 MB.
MAX_FILTER_CELLS = 1 << 22
# A seed's top bits select its cell. The six bits at each of these offsets select a bit within it.
FILTER_PROBES = 24, 30, 36

_SEED_SCHEMA = "id bigint, position int, seed bigint, words array<bigint>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive words of an item, with up to ``substitutions`` edits.

    A shorter item must match in full, with at most one substitution. Items below ``min_item_words``
    are skipped because they would match by chance. Matching ignores case and punctuation.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions <= self.window - 2:
            raise ValueError(
                "A window needs two more words than it may have substitutions"
            )
        if not 1 <= self.min_item_words <= self.window:
            raise ValueError(
                "The shortest item has between one word and a whole window"
            )

    def tolerance(self, length: int) -> int:
        """Return the substitutions allowed in a window or shorter item, leaving two words fixed."""
        if length == self.window:
            return self.substitutions
        return min(self.substitutions, 1) if length > 2 else 0

    def masks(self, length: int) -> list[tuple[int, ...]]:
        """Return the positions that each mask selects from a window or shorter item.

        Positions are assigned round-robin to ``tolerance + 2`` groups, and each mask selects two
        groups. Wherever the substitutions occur, at least one mask therefore excludes them all.
        """
        num_groups = 2 + self.tolerance(length)
        return [
            tuple(
                position
                for position in range(length)
                if position % num_groups in group_pair
            )
            for group_pair in combinations(range(num_groups), 2)
        ]


@dataclass(frozen=True)
class SeedBloomFilter:
    """A Bloom filter of bounded size. Saturation only sends more false positives to the join."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, count: int) -> SeedBloomFilter:
        index_bits = max(min(count, MAX_FILTER_CELLS - 1).bit_length(), 1)
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))"
            for offset in FILTER_PROBES
        ]
        grouped = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        cell_indices, bits = (
            grouped.agg(F.expr(f"bit_or({' | '.join(bit_exprs)})")).toArrow().columns
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_indices.to_numpy()] = bits.to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the filter might contain."""
        cell_indices = seeds >> np.uint64(65 - len(self.cells).bit_length())
        bits = self.cells.take(cell_indices.view(np.int64))
        positions = np.arange(len(seeds))
        for offset in FILTER_PROBES:
            hits = np.flatnonzero((bits >> (seeds >> offset & 63) & 1).astype(bool))
            seeds = seeds[hits]
            bits = bits[hits]
            positions = positions[hits]
        return positions


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each ``text`` against ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds a ``contaminated`` flag, an ``overlap_words`` count, and the sorted ``item_ids`` of all
    items with a matching window. Warns with the number of items skipped for being too short.

    Null and empty texts never match, and long texts are not truncated. Items with a null id count
    as matches but are omitted from ``item_ids``. Rows sharing a ``doc_id``, including null, are
    each checked on their own text. An empty benchmark flags no rows, and empty input returns an
    empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    row_key = F.xxhash64("doc_id", "text")
    text = text_or_empty().alias("text")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), text)
    _warn_of_short_items(items, overlap)
    item_seeds = items.mapInArrow(partial(_generate_item_seeds, overlap), _SEED_SCHEMA)
    renamed_seeds = item_seeds.withColumnsRenamed({"id": "item_id", "words": "wanted"})

    with staged(renamed_seeds) as staged_seeds, staged(
        staged_seeds.select("seed", "wanted").distinct()
    ) as distinct_seeds:
        count, lengths = distinct_seeds.agg(
            F.count("*"), F.collect_set(F.array_size("wanted"))
        ).first()
        seed_filter = spark.sparkContext.broadcast(
            SeedBloomFilter.of(distinct_seeds, count)
        )
        texts = docs.select(row_key.alias("id"), text)
        text_seeds = texts.mapInArrow(
            partial(_generate_text_seeds, overlap, lengths, seed_filter), _SEED_SCHEMA
        )
        matches = _verify_hits(text_seeds.join(distinct_seeds, "seed"), overlap)
        item_lookup = staged_seeds.select(
            F.xxhash64("wanted").alias("window"), "item_id"
        ).distinct()
        overlap_stats = materialize(
            _aggregate_overlaps(matches.join(materialize(item_lookup), "window"))
        )
        seed_filter.destroy()
    return left_join_lookup(docs, row_key, overlap_stats).withColumns(
        {
            "contaminated": F.col("overlap_words").isNotNull(),
            "overlap_words": F.coalesce("overlap_words", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def _warn_of_short_items(items: DataFrame, overlap: OverlapConfig) -> None:
    min_words = overlap.min_item_words
    if num_skipped := items.where(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) < min_words
    ).count():
        message = f"Benchmark items not looked for, as they have under {min_words} words: {num_skipped}"
        warnings.warn(message, stacklevel=3)


def _verify_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    length = F.array_size("words")
    mismatches = F.array_remove(
        F.zip_with("words", "wanted", lambda a, b: a == b), True
    )
    tolerance = F.get(
        F.lit([overlap.tolerance(size) for size in range(overlap.window + 1)]), length
    )
    verified = hits.where(F.array_size(mismatches) <= tolerance)
    end = (F.col("position") + length).alias("end")
    return verified.select("id", F.xxhash64("wanted").alias("window"), "position", end)


def _aggregate_overlaps(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("id").orderBy("position", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest("position", prev_max_end), F.lit(0)
    )
    span_counts = matches.drop("window").distinct().withColumn("new_words", new_words)
    return span_counts.groupBy("id").agg(
        F.sum("new_words").alias("overlap_words"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )


def _generate_item_seeds(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(to_strings(chunk["text"]), keep_punctuation=False)
        window_lengths = np.minimum(np.diff(words.first), overlap.window)
        for length in np.unique(
            window_lengths[window_lengths >= overlap.min_item_words]
        ).tolist():
            starts = words.run_starts(length)
            starts = starts[window_lengths[words.text[starts]] == length]
            for seeds in _compute_seeds(words.hashes, length, overlap.masks(length)):
                yield _build_seed_batch(
                    chunk["id"], words, length, starts, seeds[starts]
                )


def _generate_text_seeds(
    overlap: OverlapConfig,
    lengths: Sequence[int],
    seed_filter: Broadcast[SeedBloomFilter],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield only the seeds that pass the Bloom filter, to avoid shuffling the corpus."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(to_strings(chunk["text"]), keep_punctuation=False)
        for length in lengths:
            hits = []
            for seeds in _compute_seeds(words.hashes, length, overlap.masks(length)):
                starts = seed_filter.value.passing(seeds)
                starts = starts[words.text[starts] == words.text[starts + length - 1]]
                hits.append((starts, seeds[starts]))
            yield _build_seed_batch(
                chunk["id"], words, length, *map(np.concatenate, zip(*hits))
            )


def _compute_seeds(
    hashes: np.ndarray, length: int, masks: Sequence[Sequence[int]]
) -> Iterator[np.ndarray]:
    """For each mask, yield the spaced seeds of all sliding windows of ``length`` words."""
    num_windows = max(len(hashes) - length + 1, 0)
    factors = mix64(np.arange(length, dtype=np.uint64), seed=length) | np.uint64(1)
    terms = [
        hashes[offset : offset + num_windows] * factors[offset]
        for offset in range(length)
    ]
    for mask in masks:
        yield sum(terms[offset] for offset in mask)


def _build_seed_batch(
    ids: pa.Array,
    words: TokenizedTexts,
    length: int,
    starts: np.ndarray,
    seeds: np.ndarray,
) -> pa.RecordBatch:
    windows = words.hashes[starts[:, None] + np.arange(length)].view(np.int64)
    return pa.record_batch(
        {
            "id": ids.take(words.text[starts]),
            "position": words.place(starts),
            "seed": seeds.view(np.int64),
            "words": to_list_array(windows.ravel(), np.full(len(starts), length)),
        }
    )
