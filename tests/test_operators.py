"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators import graph, itemsets
from smeltery.operators.joins import join_null_safe, join_dimension
from smeltery.operators.ordered import (
    with_preceding_sums,
    running_total,
    histogram_quantile,
    log_bucket,
)
from tests.samples import frame, collect_sorted_tuples


@pytest.fixture
def readings(spark):
    rng = Random(1)
    amounts = [None, 0.0, *(rng.uniform(-1, 3) ** 9 for _ in range(80))]
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(amounts)) for n in range(300)
    ]
    return frame(spark, "id bigint, kind string, amount double", rows)


def test_bucketed_running_total_matches_single_window(readings):
    window = Window.partitionBy("kind")
    expected_sums = F.sum("id").over(window.orderBy("amount")), F.sum("id").over(window)
    actual_df = running_total(
        readings, ["kind"], ["amount"], "id", log_bucket("amount")
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        readings.select("*", *expected_sums)
    )


def test_histogram_quantiles_are_exact(readings):
    amounts = sorted(row.amount for row in readings.collect() if row.amount is not None)
    histogram_df = readings.dropna(subset="amount").groupBy("amount").count()
    cumulative_df = running_total(
        histogram_df, [], ["amount"], "count", log_bucket("amount")
    )
    fractions = [Fraction(step, 20) for step in range(1, 21)]
    quantiles = cumulative_df.agg(
        *[histogram_quantile("amount", fraction) for fraction in fractions]
    ).first()
    assert list(quantiles) == [
        amounts[ceil(fraction * len(amounts)) - 1] for fraction in fractions
    ]


@pytest.mark.parametrize("slice_width", [2, 15, 1000])
def test_bucketed_preceding_sums_match_single_window(readings, slice_width):
    window = Window.partitionBy("kind").orderBy("id").rowsBetween(-3, -1)
    bucket = F.floor(F.col("id") / slice_width)
    actual_df = with_preceding_sums(
        readings, ["kind"], ["id"], {"recent": "id"}, 3, bucket
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        readings.select("*", F.sum("id").over(window))
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_join_dimension_respects_broadcast_threshold(
    spark, configure, capsys, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    fact_df = frame(spark, "id int", [(1,), (1,), (2,), (None,)])
    joined_df = join_dimension(
        fact_df, frame(spark, "id int, name string", [(1, "one"), (None, "?")]), ["id"]
    )
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (threshold != "-1")


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(spark, "id int", [(1,), (None,)])
    right_df = frame(spark, "id int", [(None,)])
    assert collect_sorted_tuples(join_null_safe(left_df, right_df, ["id"], "anti")) == [
        (1,)
    ]


@pytest.mark.parametrize("links_per_task", [20, graph.EDGES_PER_TASK])
def test_connected_components_are_independent_of_edges_per_task(spark, links_per_task):
    rng = Random(1)
    ids = rng.sample(range(1000), 400)
    edges = list(zip(ids[:149], ids[1:150])) + [
        (ids[150], neighbor) for neighbor in ids[150:250]
    ]
    edges += [tuple(rng.choices(ids[250:], k=2)) for _ in range(90)]

    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    )
    roots_df = graph.connected_components(
        frame(spark, "a int, b int", edges), links_per_task
    )
    assert collect_sorted_tuples(roots_df) == expected


@pytest.mark.parametrize(("wide_from", "min_count"), [(64, 3), (4, 4), (4, 2)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, wide_from, min_count
):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", wide_from)
    rng = Random(1)
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(60)]
    baskets += [list(range(12)), list(range(6)), list(range(6))]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = sorted(
        (list(items), n) for items, n in support_counts.items() if n >= min_count
    )
    miner = itemsets.Baskets(
        frame(spark, "basket int, item int", rows), "basket", "item"
    )
    assert miner.count == len(baskets)
    assert collect_sorted_tuples(miner.frequent_sets(min_count)) == expected


def test_wide_basket_suffixes_are_spread_across_partitions(spark):
    baskets = itemsets.Baskets(
        spark.range(3000).withColumn("basket", F.lit(1)), "basket", "id"
    )
    suffixes_by_partition = baskets._spread_tails(baskets._rows).groupBy(
        F.spark_partition_id()
    )
    item_counts = [
        count
        for _, count in suffixes_by_partition.agg(
            F.sum(F.array_size("items"))
        ).collect()
    ]
    assert sum(item_counts) == 3000 * 2999 // 2 and max(item_counts) < 0.4 * sum(
        item_counts
    )
