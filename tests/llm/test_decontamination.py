import re
from itertools import combinations
from random import Random

import pytest

from smeltery.llm import decontamination
from smeltery.llm.decontamination import OverlapConfig, find_contamination
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.samples import frame, collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return frame(spark, "item_id bigint, text string", list(rows))


def brute_force_contamination(text, items):
    doc_words = re.findall(r"\w+", text.lower())
    overlap_positions = set()
    matched_ids = set()
    for doc_start in range(len(doc_words) - 12):
        for item_id, item in enumerate(items):
            for item_start in range(len(item) - 12):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + 13], item[item_start:]
                        )
                    )
                    <= 2
                ):
                    overlap_positions.update(range(doc_start, doc_start + 13))
                    matched_ids.add(item_id)
    return len(overlap_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (20, 4), (8, 6)]
)
def test_masks_tolerate_all_allowed_substitutions(window, substitutions):
    masks = OverlapConfig(window, substitutions).masks(window)
    for substituted_positions in combinations(range(window), substitutions):
        assert any(set(substituted_positions).isdisjoint(mask) for mask in masks)


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 2])
def test_overlaps_match_brute_force(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = Random(1)
    items = [words(rng, rng.randint(13, 30)) for _ in range(6)]
    texts = []
    for _ in range(80):
        leaked_words = replace_words(
            rng.choice(items), *rng.sample(range(25), rng.randint(0, 8))
        )
        texts.append(
            " ".join(
                [*words(rng, rng.randint(0, 9)), *leaked_words[rng.randint(0, 4) :]]
            )
        )
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_rows = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    for row in result_rows:
        assert (row.overlap_words, row.item_ids) == brute_force_contamination(
            row.text, items
        )
    assert 20 < sum(row.contaminated for row in result_rows) < 70


def test_edge_case_rows_are_checked_independently(spark):
    rng = Random(2)
    item = words(rng, 20)
    null_id_text = generate_text(rng, 13)
    short_item = words(rng, 9)
    item_text = " ".join(item)
    items = [
        (7, item_text),
        (3, item_text),
        (None, null_id_text),
        (5, " ".join(short_item)),
        (6, "a b"),
        (8, None),
    ]
    expected = [
        (None, None, 0, []),
        (None, null_id_text, 13, []),
        (1, "", 0, []),
        (1, ",\n“".join(item).upper(), 20, [3, 7]),
        (2, " ".join(item[:10]), 0, []),
        (3, " ".join(item[10:]), 0, []),
        (4, f"a b {' '.join(short_item)}", 9, [5]),
        (4, f"a b {' '.join(short_item)}", 9, [5]),
        (5, " ".join(replace_words(short_item, 4)), 9, [5]),
        (5, " ".join([*replace_words(short_item, 4)[:-1], "üüü"]), 0, []),
        (6, f"{generate_text(rng, 200_000)} {item_text}", 20, [3, 7]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in expected])
    ).coalesce(1)
    result_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text", "overlap_words", "item_ids")
        == expected
    )
    assert_conflicting_columns_preserved(result_df.collect())


def test_short_items_match_with_at_most_one_substitution(spark):
    rng, expected = Random(4), {}
    items = {length: words(rng, length) for length in range(8, 13)}
    for length, item in items.items():
        for pos in range(length):
            expected[" ".join(replace_words(item, pos))] = [length]
            expected[" ".join(replace_words(item, pos, (pos + 3) % length))] = []
    benchmark_df = make_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    result_rows = find_contamination(
        documents(spark, enumerate(expected)), benchmark_df
    ).collect()
    assert {row.text: row.item_ids for row in result_rows} == expected


def test_lists_all_items_sharing_a_window_and_warns_about_skipped_items(spark):
    rng = Random(5)
    shared_text = generate_text(rng, 13)
    items = [
        (1, f"{shared_text} {generate_text(rng, 5)}"),
        (2, f"{generate_text(rng, 5)} {shared_text}"),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [*items, (3, generate_text(rng, 7)), (4, None), (5, generate_text(rng, 8))],
    )
    with pytest.warns(UserWarning, match="under 8 words: 2"):
        result_df = find_contamination(
            documents(spark, [(1, shared_text)]), benchmark_df
        )
    assert collect_sorted_tuples(result_df, "overlap_words", "item_ids") == [
        (13, [1, 2])
    ]


def test_empty_inputs_report_no_contamination(spark):
    text = generate_text(Random(3), 30)
    result_df = find_contamination(
        documents(spark, [(1, text)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result_df, "contaminated") == [(False,)]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
