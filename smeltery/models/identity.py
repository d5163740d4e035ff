"""Entity resolution: identify accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.graph import assign_clusters
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize

MIN_PHONE_DIGITS = 7
EM_STEPS = 200

# Comparison levels for a pair of values. A missing value has no level and adds no match weight.
DIFFERENT, SIMILAR, EQUAL = LEVELS = range(3)
FIELDS = "name", "city", "email", "phone"
# Skip typo matching for longer values, which are not plausible names or addresses.
MAX_FUZZY_MATCH_LENGTH = 254


def normalise_email(email: Column) -> Column:
    """Trim the address and lowercase its ASCII letters; return null for placeholders with no @."""
    normalised = F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
    return F.when(email.contains("@"), normalised)


def normalise_phone(phone: Column) -> Column:
    """Strip non-digit characters; return null for placeholders with too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _filter_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key is shared, adding the lowest customer ID for that key as ``first``."""
    groups = df.groupBy(*keys).agg(
        F.min("customer_id").alias("first"), F.count("*").alias("n")
    )
    return join_dimension(df, groups.where(F.col("n") > 1).drop("n"), keys, "inner")


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster accounts that share an email address or phone number, directly or transitively."""
    contacts = F.array(normalise_email(F.col("email")), normalise_phone(F.col("phone")))
    contact_keys = materialize(
        accounts.select("customer_id", F.explode(contacts).alias("key")).distinct()
    )
    edges = _filter_shared_keys(contact_keys.dropna(), "key").select(
        "customer_id", "first"
    )
    return assign_clusters(
        contact_keys.select("customer_id").distinct(), "customer_id", edges
    )


def _normalise_letters(column: str) -> Column:
    return F.nullif(F.regexp_replace(F.lower(column), r"\P{L}", ""), F.lit(""))


def _consonant_key(name: Column) -> Column:
    """Build a match key that drops vowels and accented letters and collapses repeated letters."""
    return F.regexp_replace(F.regexp_replace(name, r"[aeiouyÀ-ɏ]", ""), r"(.)\1+", "$1")


def _deletion_variants(value: Column) -> Column:
    """Return the value and its one-character deletions. Values one typo apart share a variant."""
    length = F.when(
        F.length(value) <= MAX_FUZZY_MATCH_LENGTH, F.length(value)
    ).otherwise(0)

    def delete_char(position: Column) -> Column:
        return F.concat(F.left(value, position - 1), F.substr(value, position + 1))

    return F.transform(F.sequence(F.lit(0), length), delete_char)


def _unpivot_fields(accounts: DataFrame) -> DataFrame:
    """Unpivot to one row per account and non-null ``field``, with its ``value`` and ``city``."""
    normalised = accounts.select(
        "customer_id",
        _normalise_letters("customer_name").alias("name"),
        _normalise_letters("city").alias("city"),
        normalise_email(F.col("email")).alias("email"),
        normalise_phone(F.col("phone")).alias("phone"),
    )
    values = normalised.select("customer_id", "city", F.posexplode(F.array(*FIELDS)))
    return values.toDF("customer_id", "city", "field", "value").dropna(subset="value")


def _with_blocking_keys(values: DataFrame) -> DataFrame:
    value = F.col("value")
    is_name = F.col("field") == FIELDS.index("name")
    keys = F.array_append(
        _deletion_variants(value),
        F.when(is_name, _consonant_key(value)).otherwise(value),
    )
    exploded = values.select("*", F.explode(F.array_distinct(keys)).alias("key"))
    return exploded.withColumn("key", F.xxhash64("field", "key"))


def _build_composite_blocks(values: DataFrame) -> DataFrame:
    """Build a ``block`` per account and combination of exact or fuzzy keys in two or more fields.

    Fuzzy keys are used only when distinct values share them; the exact key covers the rest.
    """
    keyed = _with_blocking_keys(values)
    key_stats = keyed.groupBy("key").agg(
        (F.min("value") < F.max("value")).alias("several")
    )
    fuzzy_keys = join_dimension(
        keyed, key_stats.where("several").select("key"), ["key"], "inner"
    )
    exact_keys = values.select(
        "customer_id", "field", F.xxhash64("value", "field").alias("key")
    )
    keys = exact_keys.union(fuzzy_keys.select(exact_keys.columns))
    field_keys = [F.when(F.col("field") == i, F.col("key")) for i in range(len(FIELDS))]
    combinations = keys.groupBy("customer_id").agg(
        *(F.collect_set(key).alias(field) for field, key in zip(FIELDS, field_keys))
    )
    for field in FIELDS:
        combinations = combinations.withColumn(
            field, F.explode(F.concat(field, F.array(F.lit(None))))
        )
    composite_keys = combinations.where(
        sum(F.col(field).isNotNull().cast("int") for field in FIELDS) > 1
    )
    return composite_keys.select("customer_id", F.xxhash64(*FIELDS).alias("block"))


def _generate_candidate_pairs(values: DataFrame) -> DataFrame:
    """Pair each account with the lowest customer ID (``first``) in each of its blocks.

    This yields only a few pairs per account, even when many accounts share a name or placeholder.
    """
    keyed = _with_blocking_keys(values.where(F.col("field") != FIELDS.index("city")))
    blocks = materialize(
        _build_composite_blocks(values).union(keyed.select("customer_id", "key"))
    )
    pairs = _filter_shared_keys(blocks, "block").drop("block")
    return pairs.where("customer_id != first").distinct()


def _with_u_probabilities(values: DataFrame, account_count: int) -> DataFrame:
    """Add the u-probabilities that an unrelated account has an ``equal`` or ``similar`` value.

    Frequencies exclude the two accounts being compared. Values not seen in a third account use a
    Good-Turing estimate, based on how many values occur in exactly two and three accounts.
    """
    counts = materialize(values.groupBy("field", "value").count())
    good_turing = "(3 * count_if(count = 3) + 0.5) / (count_if(count = 2) + 1)"
    pseudocounts = counts.groupBy("field").agg(
        F.expr(f"double(least({good_turing}, 1)) AS unseen")
    )
    keyed = _with_blocking_keys(counts)
    block_sizes = keyed.groupBy("key").agg(
        F.sum("count").alias("crowd"), F.count("*").alias("values")
    )
    by_value = join_dimension(keyed, block_sizes.where("values > 1"), ["key"]).groupBy(
        *counts.columns
    )
    value_stats = join_dimension(
        by_value.agg(F.expr("sum(crowd - count) AS near")), pseudocounts, ["field"]
    )
    u_probabilities = value_stats.selectExpr(
        "field",
        "value",
        f"(greatest(count - 2, 0) + unseen) / {account_count} AS equal",
        f"(greatest(near + count - 2, 0) + unseen) / {account_count} AS similar",
    )
    return join_dimension(values.drop("city"), u_probabilities, ["field", "value"])


def _compare_pairs(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Compute each pair's comparison ``levels`` and negative log u-probability (``surprise``)."""
    packed = values.select(
        "customer_id", "field", F.struct("value", "equal", "similar")
    )
    left = pairs.join(packed.toDF("customer_id", "field", "a"), "customer_id")
    joined = join_dimension(
        left, packed.toDF("first", "field", "b"), ["first", "field"], "inner"
    )
    a, b = F.col("a.value"), F.col("b.value")
    is_name_variant = (F.col("field") == FIELDS.index("name")) & (
        _consonant_key(a) == _consonant_key(b)
    )
    is_similar = (
        F.arrays_overlap(_deletion_variants(a), _deletion_variants(b)) | is_name_variant
    )
    level = F.when(a == b, EQUAL).when(is_similar, SIMILAR).otherwise(DIFFERENT)
    u_prob = F.array(F.lit(1.0), F.greatest("a.similar", "b.similar"), "a.equal")[
        F.col("level")
    ]
    levels = [
        F.max(F.when(F.col("field") == i, F.col("level"))) for i in range(len(FIELDS))
    ]
    return (
        joined.withColumn("level", level)
        .groupBy("customer_id", "first")
        .agg(
            F.array(*levels).alias("levels"),
            F.round(-F.sum(F.log(F.least(u_prob, F.lit(1.0)))), 1).alias("surprise"),
        )
    )


def fit_fellegi_sunter(
    levels: np.ndarray,
    neg_log_u: np.ndarray,
    pair_counts: np.ndarray,
    total_pairs: float,
) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the log m-probability of each field and level.

    Fits the Fellegi-Sunter (1969) model to ``pair_counts`` by expectation-maximisation. ``levels``
    one-hot encodes the comparison level for each agreement pattern and field.
    """
    match_probs = (levels[:, :, SIMILAR:].sum(axis=(1, 2)) > len(FIELDS) / 2).astype(
        float
    )
    for _ in range(EM_STEPS):
        level_counts = np.tensordot(match_probs * pair_counts, levels, 1) + 0.5
        log_m = np.log(level_counts / level_counts.sum(axis=1, keepdims=True))
        log_prior = np.log((match_probs @ pair_counts + 0.5) / total_pairs)
        match_probs = 1 / (
            1 + np.exp(-(log_prior + neg_log_u + np.tensordot(levels, log_m)))
        )
    return float(log_prior), log_m


def find_probable_duplicates(accounts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster likely duplicate accounts by probabilistic matching on name, city, email and phone.

    Values are compared as equal, one typo apart or different. Agreement on rarer values carries
    more weight, and per-field agreement rates for true duplicates are estimated without labels.
    A match requires agreement in at least two fields. Returns each account's cluster, plus the
    ``match_probability`` and agreeing fields (``matched_on``) of its best match, if any.
    """
    accounts = materialize(accounts)
    account_count = max(accounts.count(), 1)
    values = _unpivot_fields(accounts)
    pairs = materialize(
        _compare_pairs(
            _generate_candidate_pairs(values),
            _with_u_probabilities(values, account_count),
        )
    )
    patterns = (
        pairs.groupBy("levels", "surprise")
        .count()
        .orderBy("levels", "surprise")
        .collect()
    )
    one_hot = (
        np.array([row.levels for row in patterns], float).reshape(-1, len(FIELDS), 1)
        == LEVELS
    )
    neg_log_u, pair_counts = np.array([row[1:] for row in patterns]).reshape(-1, 2).T
    log_prior, log_m = fit_fellegi_sunter(
        one_hot, neg_log_u, pair_counts, account_count**2 / 2
    )

    levels = [F.col("levels")[i] for i in range(len(FIELDS))]
    weights = [
        F.zeroifnull(F.get(F.lit(field_log_m), level))
        for field_log_m, level in zip(log_m.tolist(), levels)
    ]
    probability = 1 / (1 + F.exp(-sum(weights, F.col("surprise") + log_prior)))
    matched_fields = [
        F.when(level > DIFFERENT, field) for field, level in zip(FIELDS, levels)
    ]
    is_multi_field = F.array_size(F.array_compact(F.array(*matched_fields))) > 1
    match_details = F.struct(
        probability.alias("match_probability"),
        F.concat_ws(",", *matched_fields).alias("matched_on"),
    )
    edges = pairs.where(is_multi_field & (probability >= threshold))
    endpoints = edges.withColumn(
        "customer_id", F.explode(F.array("customer_id", "first"))
    )
    best_matches = endpoints.groupBy("customer_id").agg(
        F.max(match_details).alias("link")
    )

    vertices = accounts.select("customer_id", "customer_name")
    clusters = assign_clusters(
        vertices, "customer_id", edges.select("customer_id", "first")
    )
    return clusters.join(best_matches, "customer_id", "left").select(
        *clusters.columns, "link.*"
    )
