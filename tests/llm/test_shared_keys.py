from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from smeltery.llm.arrays import concat_ranges
from smeltery.llm.shared_keys import _group_keys, lookup_shared_keys, with_shared_keys
from smeltery.workers import ship_library


def test_shared_keys_match_brute_force(spark, monkeypatch):
    def extract_keys(batch):
        counts = batch["keys"].value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), counts)
        return (
            batch["keys"].flatten().to_numpy(),
            row_indices,
            concat_ranges(0 * counts, counts),
        )

    def emit_shared_keys(batch, shared_keys):
        keys, row_indices, _ = extract_keys(batch)
        matches, key_stats = lookup_shared_keys(keys, shared_keys)
        fields = {name: key_stats[name].copy() for name in key_stats.dtype.names}
        yield pa.record_batch({"id": batch["id"].take(row_indices[matches]), **fields})

    rng = Random(1)
    hot_key, *other_keys = (rng.getrandbits(64) - 2**63 for _ in range(1000))
    rows = [
        (row_id, [*rng.sample(other_keys, 4) * 2, hot_key])
        for row_id in range(200, -100, -1)
    ]
    occurrences_by_key = {}
    for row_id, keys in rows:
        for position, key in enumerate(keys):
            occurrences_by_key.setdefault(key, []).append((row_id, position))
    expected = [
        (row_id, key, *min(occurrences), len(occurrences))
        for key, occurrences in occurrences_by_key.items()
        if min(occurrences)[0] < max(occurrences)[0]
        for row_id, _ in occurrences
    ]

    ship_library(spark)
    monkeypatch.setattr("smeltery.llm.shared_keys.PART_KEYS", 100)
    keys_df = spark.createDataFrame(rows, "id bigint, keys array<bigint>")
    with with_shared_keys(keys_df, F.size("keys"), extract_keys) as partitions:
        schema = "id bigint, key bigint, first_id bigint, position int, holders bigint"
        assert sorted(
            map(tuple, partitions.map(emit_shared_keys, schema).collect())
        ) == sorted(expected)
        assert partitions.rows.select("part").distinct().count() == 28


def test_group_keys_distinguishes_keys_differing_only_in_low_bits():
    order, unique_keys, group_offsets = _group_keys(np.array([3, -1, 2, 3, 0, -2, 2]))
    group_indices = [group.tolist() for group in np.split(order, group_offsets[1:-1])]
    assert list(zip(unique_keys, group_indices)) == [
        (0, [4]),
        (2, [2, 6]),
        (3, [0, 3]),
        (-2, [5]),
        (-1, [1]),
    ]
