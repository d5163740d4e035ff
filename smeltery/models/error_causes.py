"""Cluster errors by likely root cause, using the terms in their messages and tracebacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.monitoring.errors import deduplicate_errors, error_type
from smeltery.operators.graph import connected_components
from smeltery.operators.joins import join_dimension
from smeltery.operators.ordered import running_total, log_bucket
from smeltery.sources.scratch import materialize

LABEL_TERMS = 8


def _extract_terms() -> Column:
    """Tokenise the innermost exception into distinct terms, ignoring any wrapping exceptions."""
    stack_line_pattern = r"(?dm)^(?: .*|Traceback \(most recent call last\):)$"
    *chained, raised = (
        F.regexp_replace(name, stack_line_pattern, "")
        for name in ("cause_traceback", "context_traceback", "traceback")
    )
    outermost = F.concat_ws(" ", "error_type", "error_message", raised)
    innermost = F.coalesce(
        *(F.when(text.rlike(r"\p{L}"), text) for text in chained), outermost
    )
    return F.array_distinct(
        F.regexp_extract_all(F.lower(innermost), F.lit(r"\b\p{L}+\b"), 0)
    )


def cluster_errors(
    errors: DataFrame, min_similarity: float = 0.5, min_freq_ratio: float = 0.25
) -> DataFrame:
    """Assign each distinct error a ``cause_id`` (1 is the most frequent) and representative terms.

    Recurring terms identify a fault, while names and values vary. An error's *template* therefore
    drops terms whose document frequency is below ``min_freq_ratio`` times the median for its terms,
    which avoids the need for masking rules. Each template is then linked to the most similar of the
    more frequent templates, if their Jaccard similarity is at least ``min_similarity``. The
    vocabulary is not restricted, and the number of clusters is inferred from the data.
    """
    context_cols = ["run_id", "pipeline_name", "environment", "ts_utc", "stage"]
    tokenised = deduplicate_errors(
        errors, *context_cols, error_type(), _extract_terms().alias("terms")
    )
    tokenised = materialize(tokenised.withColumn("wording", F.xxhash64("terms")))
    messages = _with_templates(
        tokenised.groupBy("wording", "terms").count(), min_freq_ratio
    )
    templates = messages.groupBy("template", "terms").agg(F.sum("count").alias("count"))
    causes = _cluster_templates(materialize(templates), min_similarity)
    cause_lookup = join_dimension(
        messages.select("wording", "template"), causes, ["template"]
    ).drop("template")
    return join_dimension(tokenised.drop("terms"), cause_lookup, ["wording"]).drop(
        "wording"
    )


def _with_templates(messages: DataFrame, min_freq_ratio: float) -> DataFrame:
    """Drop each message's rare ``terms`` and hash the rest into a ``template`` ID."""
    tokens = messages.select(
        "wording", "count", F.posexplode_outer("terms").alias("at", "term")
    )
    doc_freqs = tokens.groupBy("term").agg(F.sum("count").alias("errors"))
    term_stats = (
        join_dimension(tokens, doc_freqs, ["term"])
        .groupBy("wording", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "term", "errors"))).alias(
                "words"
            ),
            F.percentile_approx("errors", 0.5).alias("middle"),
        )
    )
    frequent_terms = F.filter(
        "words", lambda word: word.errors >= min_freq_ratio * F.col("middle")
    )["term"]
    filtered = term_stats.select("wording", "count", frequent_terms.alias("terms"))
    return materialize(filtered.withColumn("template", F.xxhash64("terms")))


def _cluster_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Map each ``template`` to its ``cause_id`` and ``cause_terms``.

    To avoid an all-pairs comparison, a template is compared only with the most frequent template
    for each of its terms.
    """
    rank_key = F.struct("count", "template", "terms")
    exploded = templates.select("*", F.explode("terms").alias("term"))
    top_by_term = exploded.groupBy("term").agg(
        F.max(F.struct("count", "template")).template.alias("other")
    )
    candidates = (
        join_dimension(exploded.select("template", "term"), top_by_term, ["term"])
        .drop("term")
        .distinct()
    )
    others = templates.selectExpr("template AS other", "terms AS other_terms")
    pairs = join_dimension(
        candidates.where("template != other").join(templates, "template"),
        others,
        ["other"],
    )
    intersection_size = F.array_size(F.array_intersect("terms", "other_terms"))
    jaccard = intersection_size / F.array_size(F.array_union("terms", "other_terms"))
    matches = pairs.where(jaccard >= min_similarity).groupBy("template")
    edges = matches.agg(F.max(F.struct(jaccard, "other")).other.alias("other"))

    components = connected_components(edges).toDF("template", "cause")
    members = templates.join(components, "template", "left")
    members = members.withColumn("cause", F.coalesce("cause", "template"))
    causes = members.groupBy("cause").agg(
        (-F.sum("count")).alias("order"),
        F.array_join(F.slice(F.max(rank_key).terms, 1, LABEL_TERMS), " ").alias(
            "cause_terms"
        ),
        F.lit(1).alias("one"),
    )
    ranked = running_total(causes, [], ["order", "cause"], "one", log_bucket("order"))
    labels = ranked.selectExpr("cause", "int(running) AS cause_id", "cause_terms")
    return join_dimension(members.select("template", "cause"), labels, ["cause"]).drop(
        "cause"
    )
