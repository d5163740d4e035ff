"""Weighted mixing of data sources, with a cap on the number of epochs per source.

The sampling plan is computed from document sizes only and has one row per source. It is applied to
each document independently, so texts are never shuffled. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.frames import left_join_lookup, text_or_empty, unique_column_name
from smeltery.operators.ordered import running_total
from smeltery.session import get_shuffle_partitions
from smeltery.sources.scratch import materialize, staged

Weights = Mapping[str | None, float] | Sequence[float]

# Sources are bucketed by a name prefix of this length so they can be numbered in parallel.
NAME_SLICE_CHARACTERS = 4


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from ``source`` to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code point order. The budget is ``budget_share`` times the total
    ``size``, which defaults to the word count. Each source is capped at ``max_epochs`` times its
    own size. Any excess is redistributed by weight, or left unused once all sources are capped.

    Adds ``size``, the per-source ``source_size`` and ``target``, ``copies``, and ``taken`` (copies
    times size). Each document gets one copy per full epoch of its source. Documents are then
    sampled in a seeded order for one extra copy until the target is met to within half a document.

    A null source is treated as a regular source and sorts last. Null and empty texts have size 0,
    and a source of size 0 gets no copies. Rows with a duplicate or null ``doc_id`` are all counted.
    If they also have the same text (or the same ``size``, when given), they are sampled as a single
    document. Results are deterministic regardless of partitioning. Empty input returns an empty
    DataFrame.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or max_epochs < 1
        or budget_share < 0
    ):
        raise ValueError(
            "Give weights and a budget that are not negative, and an epoch at least"
        )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text" if size is None else size)
    size = word_count(text_or_empty()) if size is None else F.coalesce(size, F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct(F.col("source").cast("string").alias("name"))

    with staged(
        docs.select(key.alias("key"), sample_hash.alias("draw"), size.alias("size"))
    ) as sizes:
        sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        targets = _allocate_budget(
            materialize(_assign_weights(sources, weights)), budget_share, max_epochs
        )
        sampling_plan = materialize(_build_sampling_plan(sizes, targets))

    temp_columns = [
        unique_column_name(docs, base_name)
        for base_name in ("_draw", "_epochs", "_last_draw")
    ]
    hash_col, epochs_col, cutoff_col = temp_columns
    lookup = sampling_plan.toDF("key", "source_size", "target", epochs_col, cutoff_col)
    with_plan = left_join_lookup(
        docs.withColumns({hash_col: sample_hash, "size": size}), key, lookup
    )
    extra_copy = F.when(F.col(hash_col) <= F.col(cutoff_col), 1).otherwise(0)
    with_copies = with_plan.withColumn(
        "copies", (F.col(epochs_col) + extra_copy).cast("int")
    )
    return with_copies.withColumn("taken", F.col("copies") * F.col("size")).drop(
        *temp_columns
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows with a zero-based ``epoch`` column."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed.where("copies > 0").withColumn("epoch", epochs)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("key.name")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(name.eqNullSafe(source), float(w)) for source, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_sort_keys = sources.withColumns(
        {"unnamed": name.isNull(), "name": name, "one": F.lit(1)}
    )
    bucket = F.struct("unnamed", F.left("name", F.lit(NAME_SLICE_CHARACTERS)))
    numbered = running_total(with_sort_keys, [], ["unnamed", "name"], "one", bucket)
    weight_index = ((F.col("running") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return numbered.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, limited to its cap.

    Uses water-filling: each iteration raises the scale to redistribute capped sources' excess.
    """
    weight = F.col("weight")
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_size * budget_share - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _build_sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's size, target, full epochs and the hash cutoff for an extra copy."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.select("key", "source_size", "target", epochs.alias("epochs"))
    sizes_by_hash = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    bucket = F.shiftright(
        "draw", 64 - get_shuffle_partitions(sizes.sparkSession).bit_length()
    )
    cumulative = running_total(sizes_by_hash, ["key"], ["draw"], "size", bucket).join(
        targets, "key"
    )
    within_target = cumulative.where(
        "running - size / 2 < target - epochs * source_size"
    )
    cutoffs = within_target.groupBy("key").agg(F.max("draw").alias("last_draw"))
    return targets.join(cutoffs, "key", "left")
