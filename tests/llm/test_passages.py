from os.path import getsize
from random import Random
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.compact_windows import (
    compact_windows,
    compute_signature_cells,
    sliding_jaccard,
)
from smeltery.llm.passages import PassageSearchConfig, remove_repeated_passages
from smeltery.sources import scratch
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.samples import collect_sorted_tuples

SMALL_NUMBERS = st.lists(st.integers(0, 6), max_size=40)


def extract_shingles(tokens):
    return [tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)]


def get_removed_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


@settings(database=None, deadline=None)
@given(SMALL_NUMBERS, st.integers(1, 8))
def test_compact_windows_match_sliding_window_argmin(values, length):
    windows = zip(*compact_windows(np.array(values, np.uint32), length))
    actual = [
        (start, min_pos)
        for min_pos, first, last in windows
        for start in range(first, last + 1)
    ]
    sliding_windows = [
        (start, values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    assert actual == [
        (start, start + window.index(min(window)))
        for start, window in sliding_windows
        if 0 not in window
    ]


@settings(database=None, deadline=None)
@given(SMALL_NUMBERS, st.integers(1, 8))
def test_equal_sets_get_equal_signatures(values, length):
    tokens = np.array(values, np.uint64)
    signatures, starts = {}, []
    for signature, first, count, _ in zip(
        *compute_signature_cells(tokens, tokens > 0, length, [0, 1])
    ):
        for start in range(first, first + count):
            starts.append(start)
            token_set = frozenset(values[start : start + length])
            assert signatures.setdefault(token_set, signature) == signature
    assert starts == [
        pos
        for pos in range(len(values) - length + 1)
        if all(values[pos : pos + length])
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=8),
    st.integers(1, 8),
)
def test_sliding_jaccard_matches_set_based_jaccard(pairs, length):
    left, right = np.array(pairs, np.uint64).T
    window_sets = [
        (set(left[pos:][:length]), set(right[pos:][:length]))
        for pos in range(len(pairs))
    ]
    expected = [
        len(a & b) / len(a | b) for a, b in window_sets[: len(pairs) - length + 1]
    ]
    assert sliding_jaccard(left, right, length).tolist() == expected


@pytest.mark.parametrize("min_similarity", [0.8, 1.0])
def test_removes_exact_duplicates_regardless_of_first_signature_occurrence(
    spark, min_similarity
):
    rng = Random(1)
    passages = [words(rng, 70) for _ in range(4)] + [words(rng, 7) * 10, ["same"] * 70]
    texts = []
    # Early documents contain fragments below the minimum length, so most signatures first occur there.
    for length in [45] * 40 + [rng.randint(48, 56) for _ in range(80)]:
        start = rng.randint(0, 70 - length)
        fragment = rng.choice(passages)[start : start + length]
        texts.append(
            [
                *words(rng, rng.randint(0, 20)),
                *fragment,
                *words(rng, rng.randint(0, 20)),
            ]
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    deduped_df = remove_repeated_passages(
        docs_df, PassageSearchConfig(min_similarity=min_similarity)
    )

    seen = set()
    for text, row in zip(texts, deduped_df.orderBy("doc_id").collect(), strict=True):
        duplicate_starts = [
            start
            for start, window in enumerate(extract_shingles(text))
            if window in seen
        ]
        duplicate_positions = {
            pos for start in duplicate_starts for pos in range(start, start + 50)
        }
        removed_positions = get_removed_positions(row)
        assert (
            removed_positions == duplicate_positions
            if min_similarity == 1
            else removed_positions >= duplicate_positions
        )
        assert row.text.split() == [
            word for pos, word in enumerate(text) if pos not in removed_positions
        ]
        assert row.removed_words == len(removed_positions)
        seen.update(extract_shingles(text))


def test_removes_near_duplicates_and_keeps_passages_below_threshold(spark):
    rng, rows, expected = Random(2), [], {}
    for base_id in range(0, 200, 5):
        passage = words(rng, 70)
        variants = [
            (passage, False),
            (replace_words(passage, 35), True),
            ([*passage[:35], "inserted", *passage[35:]], True),
            (passage[:35] + passage[36:], True),
            (
                [
                    f"{word}x" if pos % 14 == 7 else word
                    for pos, word in enumerate(passage)
                ],
                False,
            ),
        ]
        for doc_id, (variant, is_duplicate) in enumerate(variants, base_id):
            rows.append(
                (
                    doc_id,
                    " ".join([f"lead{doc_id}"] * 9 + variant + [f"end{doc_id}"] * 9),
                )
            )
            expected[doc_id] = (
                (base_id, range(9, 9 + len(variant))) if is_duplicate else None
            )
    modified_rows = (
        remove_repeated_passages(documents(spark, rows))
        .where("removed_words > 0")
        .collect()
    )
    for row in modified_rows:
        original_id, passage = expected[row.doc_id]
        assert get_removed_positions(row) <= set(passage)
        assert original_id <= row.passages[0].source_id < row.doc_id
        assert 0.8 <= row.passages[0].similarity < 1
    assert len(modified_rows) >= 0.95 * 120


def brute_force_duplicate_positions(texts):
    """Yield the word positions covered by near-duplicate windows in each text.

    Only windows from earlier texts with the same first and last 5-gram are compared.
    """
    seen_windows = {}
    for text in texts:
        windows = [
            [window[pos : pos + 5] for pos in range(46)]
            for window in extract_shingles(text)
        ]
        windows = [((ngrams[0], ngrams[-1]), set(ngrams)) for ngrams in windows]
        yield {
            pos
            for start, (endpoints, ngrams) in enumerate(windows)
            if any(
                len(ngrams & candidate) / len(ngrams | candidate) >= 0.8
                for candidate in seen_windows.get(endpoints, [])
            )
            for pos in range(start, start + 50)
        }
        for endpoints, ngrams in windows:
            seen_windows.setdefault(endpoints, []).append(ngrams)


def get_removed_positions_per_doc(spark, texts, config=PassageSearchConfig()):
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), config
    )
    return [
        get_removed_positions(row) for row in deduped_df.orderBy("doc_id").collect()
    ]


def test_near_duplicates_of_later_candidates_match_brute_force(spark):
    rng, texts = Random(5), []
    for _ in range(30):
        passage = words(rng, 50)
        fragments = [passage[:45] + words(rng, 20), words(rng, 20) + passage[5:]]
        dissimilar_variants = [
            replace_words(passage, 24, 25, 26),
            replace_words(passage, 10, 40),
        ]
        texts += [
            *fragments,
            *dissimilar_variants,
            passage,
            replace_words(passage, 25),
            replace_words(passage, 25, 33),
        ]
    # Among many variants, only one late candidate is similar enough to the last text.
    passage = words(rng, 50)
    texts += [[*passage[:24], f"a{n}", f"b{n}", *passage[26:]] for n in range(200)]
    texts += [passage, replace_words(passage, 25)]
    # Use enough LSH bands to make false negatives negligible.
    removed_positions = get_removed_positions_per_doc(
        spark, texts, PassageSearchConfig(bands=12)
    )
    assert removed_positions == list(brute_force_duplicate_positions(texts))
    assert sum(map(bool, removed_positions)) == 61


def test_high_recall_for_single_windows_at_similarity_threshold(spark):
    rng = Random(6)
    passages = [words(rng, 50) for _ in range(2000)]
    removed_positions = get_removed_positions_per_doc(
        spark, passages + [replace_words(passage, 25) for passage in passages]
    )
    assert not any(removed_positions[:2000])
    assert sum(map(bool, removed_positions)) >= 0.99 * 2000


def test_later_candidate_batches_do_not_reread_resolved_documents(spark, monkeypatch):
    rng = Random(7)
    passage = words(rng, 50)
    duplicated_texts = [words(rng, 2000) for _ in range(50)]
    variants = [[*passage[:24], f"a{n}", f"b{n}", *passage[26:]] for n in range(40)]
    # All of the passage's shingles are common but it has no match, so every candidate is compared.
    variants += [[f"c{n}", *passage[1:49], f"d{n}"] for n in range(40)]
    texts = [*variants, passage, *duplicated_texts, *duplicated_texts]
    original_write = scratch._write_and_read
    input_sizes = []

    def write_and_record_input_sizes(spark, rows, folder):
        input_sizes.extend(
            getsize(unquote(urlparse(uri).path)) for uri in rows.inputFiles()
        )
        return original_write(spark, rows, folder)

    def measure_bytes_read(batch_growth):
        input_sizes.clear()
        monkeypatch.setattr("smeltery.llm.passages.BATCH_GROWTH", batch_growth)
        assert (
            get_removed_positions_per_doc(spark, texts)
            == [set()] * 131 + [set(range(2000))] * 50
        )
        return sum(input_sizes)

    monkeypatch.setattr(scratch, "_write_and_read", write_and_record_input_sizes)
    one_batch_bytes = measure_bytes_read(1000)
    two_batch_bytes = measure_bytes_read(32)
    assert 0 < two_batch_bytes - one_batch_bytes < sum(map(len, duplicated_texts))


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each materialized intermediate result."""
    original_write = scratch._write_and_read
    row_counts = []

    def write_and_count(spark, rows, folder):
        materialized_df = original_write(spark, rows, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    return row_counts


def test_materialized_rows_do_not_grow_with_windows_and_offsets_compared(
    spark, stored_rows
):
    rng = Random(8)
    # Reordered lines shorter than a window produce many offsets to compare but nothing to remove.
    lines_per_doc = [[words(rng, 30) for _ in range(100)] for _ in range(10)]
    texts = [
        sum(ordered_lines, [])
        for lines in lines_per_doc
        for ordered_lines in (lines, lines[::-1])
    ]
    assert get_removed_positions_per_doc(spark, texts) == [set()] * 20
    assert max(stored_rows) < 1000


def test_windows_partly_overlapping_a_common_passage_do_not_scan_all_candidates(
    spark, stored_rows
):
    rng = Random(9)
    passage = words(rng, 50)
    texts = [passage] * 1500
    for i in range(100):
        prefixed_passage = [f"lead{i}", *passage[:49]]
        # All three share a prefix. The second's similarity to the third misses or just meets the threshold.
        variant = (
            replace_words(prefixed_passage, 25)
            if i % 10 == 0
            else replace_words(prefixed_passage, 25, 26)
        )
        texts += [prefixed_passage[:45] + words(rng, 5), variant, prefixed_passage]
    removed_positions = get_removed_positions_per_doc(
        spark, texts, PassageSearchConfig(bands=12)
    )
    assert removed_positions == list(brute_force_duplicate_positions(texts))
    assert max(stored_rows) < 50_000


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6)), min_size=1),
    st.integers(1, 8),
)
def test_intersected_windows_match_per_row_argmin(pairs, length):
    values = np.array(pairs, np.uint32).T
    min_positions, first, last = compact_windows(values, length)
    starts = range(len(pairs) - length + 1)
    expected = [
        (start + values[:, start : start + length].argmin(axis=1)).tolist()
        for start in starts
    ]
    assert np.repeat(min_positions.T, last - first + 1, axis=0).tolist() == expected


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    passage = generate_text(rng, 60)
    other_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 100_000)
    expected = [
        (None, passage, passage),
        (-5, None, None),
        (0, "", ""),
        (1, f"{passage} {passage}", f"{passage} {passage}"),
        (1, f"{passage} {passage}", f"{passage} {passage}"),
        (2, f"😀\n{passage.upper()}\n\nend", "😀\nend"),
        (2, f"🙂 {other_passage}", f"🙂 {other_passage}"),
        (3, f"{long_text} {other_passage}", f"{long_text} "),
        *[(doc_id, passage, "") for doc_id in (4, 4, *range(5, 300))],
    ]
    docs_df = with_conflicting_columns(documents(spark, [row[:2] for row in expected]))
    deduped_df = remove_repeated_passages(docs_df.withColumn("original", docs_df.text))
    assert collect_sorted_tuples(deduped_df, "doc_id", "original", "text") == expected
    assert_conflicting_columns_preserved(deduped_df.collect())


def test_fully_removes_long_and_repetitive_duplicates(spark):
    rng = Random(4)
    texts = [generate_text(rng, 20_000), "ha " * 20_000]
    rows = [*enumerate(texts), (2, f"own words {texts[0]}"), (3, f"{texts[1]}end")]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    expected = [
        (0, texts[0], 0),
        (1, texts[1], 0),
        (2, "own words ", 20_000),
        (3, "end", 20_000),
    ]
    assert (
        collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_words") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
