from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from smeltery.llm.mixing import mix_sources, repeat_documents
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import frame, collect_sorted_tuples


def make_documents_df(spark, rows):
    return frame(spark, "doc_id bigint, source string, text string", rows)


def redistribute_until_feasible(sizes, weights, budget):
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * budget_per_weight, 3 * sizes[source]
            )
    return targets


@pytest.mark.parametrize("budget_share", [1.0, 2.5, 4.0])
def test_sources_are_sampled_by_weight_up_to_epoch_cap(spark, budget_share):
    rng = Random(1)
    doc_counts = {
        "": 3,
        "Z": 40,
        "a": 300,
        "abcd10": 60,
        "abcd9": 1,
        "\uffff": 25,
        "😀": 90,
        None: 70,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, source, generate_text(rng, rng.randint(1, 40)))
        for n, source in enumerate(sources)
    ]
    mixed_rows = mix_sources(
        make_documents_df(spark, rows), [5, 2, 1], budget_share=budget_share
    ).collect()

    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
        assert row.size == len(row.text.split()) and row.taken == row.copies * row.size
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip(doc_counts, [5, 2, 1] * 3))
    targets = redistribute_until_feasible(
        sizes, weights, budget_share * sum(sizes.values())
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 20
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = make_documents_df(
        spark, [(doc_id, "a", "one word") for doc_id in range(200)]
    )
    baseline = collect_sorted_tuples(mix_sources(docs_df, [1], budget_share=0.5))
    assert (
        collect_sorted_tuples(mix_sources(docs_df, [1], budget_share=0.5, seed=1))
        != baseline
    )
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        collect_sorted_tuples(
            mix_sources(docs_df.repartition(5), [1], budget_share=0.5)
        )
        == baseline
    )


@pytest.mark.parametrize(("doc_id", "given_size"), [(None, False), (7, True)])
def test_meets_target_with_null_or_duplicate_ids(spark, doc_id, given_size):
    docs_df = make_documents_df(
        spark, [(doc_id, "a", "word " * count) for count in range(1, 101)]
    )
    size_col = F.col("size") * 2 if given_size else None
    docs_df = docs_df.withColumn("size", F.length("text"))
    mixed_rows = mix_sources(docs_df, [1], budget_share=0.5, size=size_col).collect()
    deviation = sum(row.taken for row in mixed_rows) - mixed_rows[0].target
    assert abs(deviation) <= max(row.size for row in mixed_rows) / 2


def test_handles_edge_case_rows_with_weights_keyed_by_source(spark):
    expected = [
        (None, None, "a\x0bb\u00a0c\r\n", 2, 3),
        (1, "blank", None, 0, 0),
        (2, "blank", " ", 0, 0),
        (3, "twice", "a b c", 3, 3),
        (3, "twice", "a b c", 3, 3),
        (4, "unlisted", "x " * 300_000, 300_000, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:3] for row in expected])
    )
    mixed_df = mix_sources(
        docs_df.withColumn("size", F.lit("own")), {None: 1, "blank": 1, "twice": 1}
    )
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "source", "text", "size", "copies")
        == expected
    )
    assert_conflicting_columns_preserved(mixed_df.collect())
    epochs = collect_sorted_tuples(
        repeat_documents(mixed_df).where("source IS NULL"), "epoch"
    )
    assert epochs == [(0,), (1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), [5, 2, 1]).collect() == []
