"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import frame

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"]

# Names that collide with the operators' temporary columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_kept",
    "_epochs",
    "_last_draw",
    "_other_0",
    "a.b",
    "bits",
    "count",
    "draw",
    "id",
    "key",
    "node",
    "root",
    "row",
    "site",
    "start",
    "version",
    "weight",
    "words",
    "x`y",
    "_draw",
)


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_words(tokens: list[str], *positions: int) -> list[str]:
    return [f"other{i}" if i in positions else word for i, word in enumerate(tokens)]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def brute_force_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
