"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Features are hashed character n-grams
taken within words, including the word boundaries. Term frequency is sublinear: each doubling adds
one to an n-gram's count. The ratios are computed over all training texts, and a logistic regression
is then fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    chunk_slices,
    iter_chunks,
    to_list_array,
    to_strings,
)
from smeltery.llm.frames import text_or_empty
from smeltery.llm.logistic import fit_logistic, sigmoid
from smeltery.llm.words import TokenizedTexts, case_fold_texts, hash_shingles
from smeltery.session import eager_shuffle_cleanup
from smeltery.sources.scratch import staged
from smeltery.workers import ship_library

GRAM_LENGTHS = range(3, 9)
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Pseudocount added to each n-gram, split between the classes in proportion to their n-gram totals.
SMOOTHING = 2.0
# Shingle size in words. Labelled texts with the same MinHash are treated as near-duplicates.
MINHASH_SHINGLE_WORDS = 12


@dataclass(frozen=True)
class ToxicityModel:
    """The log odds of a text are ``bias`` plus the ``weights`` of its n-grams' ``buckets``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 1_000_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for the labelled documents, joined on ``doc_id``.

    More than ``max_labels`` distinct labels are deterministically sampled down to about that many.
    The limit allows the labels to be broadcast, so the join never shuffles the corpus.
    """
    valid_labels_df = labels.select("doc_id", "toxic").dropna().distinct()
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels_df.count(), 1)))
        < max_labels
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(valid_labels_df.where(is_sampled)), "doc_id"
    )


def train_toxicity(
    labelled_df: DataFrame,
    *,
    max_fit_rows: int = 30_000,
    max_fit_values: int = 20_000_000,
    min_g_statistic: float = 15.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on rows with ``text`` and a ``toxic`` label of 0 or 1.

    Exact and near-duplicates are deduplicated per label to avoid overfitting to their wording.
    N-grams are counted over all remaining rows. Feature selection keeps every n-gram with a G
    statistic of at least ``min_g_statistic``, so only the number of hash buckets limits model size.
    Noise from the other n-grams would outweigh a few insults in a long text.

    The regression uses an L2 ``penalty`` and is fitted on a deterministic sample of whole rows,
    capped at about ``max_fit_rows`` rows and ``max_fit_values`` occurrences of selected n-grams.

    Rows with a null label are ignored, and null texts are treated as empty. With one class or no
    rows, the model scores every text as the smoothed fraction of toxic rows.
    """
    if min(max_fit_rows, max_fit_values) < 1:
        raise ValueError("The bounds of the sample must be positive")
    spark = labelled_df.sparkSession
    ship_library(spark)
    label = F.col("toxic").cast("boolean")
    valid_df = labelled_df.where(label.isNotNull()).select(
        text_or_empty().alias("text"), label
    )
    with (
        eager_shuffle_cleanup(spark),
        staged(
            valid_df.withColumn(
                "family", F.arrow_udf(_compute_minhashes, "bigint")("text")
            )
        ) as minhash_df,
        staged(
            minhash_df.groupBy("family", "toxic").agg(F.min("text").alias("text"))
        ) as deduped_df,
    ):
        num_rows, num_toxic = deduped_df.agg(F.count("*"), F.count_if("toxic")).first()
        if num_toxic in (0, num_rows):
            odds = (num_toxic + 1) / (num_rows - num_toxic + 1)
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), float(np.log(odds))
            )
        buckets, ratios, num_values = _compute_log_count_ratios(
            deduped_df, min_g_statistic
        )
        sample_size = min(max_fit_rows, num_rows * max_fit_values / max(num_values, 1))
        hashed_df = deduped_df.withColumn("draw", F.xxhash64("text"))
        sample = _collect_features(
            hashed_df.where(F.pmod("draw", F.lit(num_rows)) < sample_size), buckets
        )
    features = sample["features"].combine_chunks()
    weights, bias = fit_logistic(
        features.flatten().to_numpy(),
        features.value_lengths().to_numpy(),
        ratios,
        sample["toxic"].to_numpy(),
        penalty,
    )
    return ToxicityModel(buckets, weights * ratios, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 or 0.

    A text is predicted toxic if its score is at least ``threshold``. Only the text is used, and it
    is never truncated. Null and empty texts score the same as a text with no known n-grams. Rows
    are scored independently, so ids and duplicates have no effect. Empty input returns an empty
    result.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(model.buckets)
        for batch in batches:
            log_odds = np.full(len(batch), model.bias)
            for chunk in chunk_slices(batch):
                texts = to_strings(batch[chunk])
                text_idx, feature_ids = _extract_ngram_buckets(texts, feature_index)
                log_odds[chunk] += np.bincount(
                    text_idx, model.weights[feature_ids], len(texts)
                )
            yield pa.array(sigmoid(log_odds))

    scored_df = docs.withColumn("score", toxicity(text_or_empty()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. The match probability is the shingles' Jaccard similarity."""
    minhashes = []
    for chunk in chunk_slices(texts):
        words = TokenizedTexts.of(to_strings(texts[chunk]), keep_punctuation=False)
        for word_hashes in np.split(words.hashes, words.first[1:-1]):
            minhashes.append(
                hash_shingles(
                    word_hashes, min(MINHASH_SHINGLE_WORDS, len(word_hashes))
                ).min()
            )
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def _extract_ngram_buckets(
    texts: Sequence[str], feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, n-gram bucket) pairs, repeated by sublinear term frequency.

    If ``feature_index`` is given, keep only the selected buckets and return their feature ids.
    """
    characters, offsets = case_fold_texts(texts, keep_punctuation=False)
    shifted_text_idx = np.repeat(np.arange(len(texts)) << BUCKET_BITS, np.diff(offsets))
    is_word_char = characters != 0
    hashes = (characters[:-1] + GOLDEN_GAMMA) * GOLDEN_GAMMA + characters[1:]
    within_word = np.ones(len(hashes), bool)
    pair_arrays = []
    for length in range(3, GRAM_LENGTHS.stop):
        hashes = hashes[:-1] * GOLDEN_GAMMA + characters[length - 1 :]
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        if length in GRAM_LENGTHS:
            positions = np.flatnonzero(within_word)
            bucket = (
                hashes[positions] * MIX_MULTIPLIERS[0] >> np.uint64(64 - BUCKET_BITS)
            ).view(np.int64)
            if feature_index is not None:
                bucket = feature_index.take(bucket)
                selected = np.flatnonzero(bucket >= 0)
                positions = positions[selected]
                bucket = bucket[selected]
            pair_arrays.append(shifted_text_idx[positions] | bucket)
    pairs = np.sort(np.concatenate(pair_arrays))
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
    _, sublinear_tf = np.frexp(np.diff(run_starts, append=len(pairs)))
    pairs = np.repeat(pairs[run_starts], sublinear_tf)
    return pairs >> BUCKET_BITS, pairs & (BUCKETS - 1)


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    feature_index = np.full(BUCKETS, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each bucket's sublinear term frequency over a partition's clean and toxic texts."""
    counts = np.zeros((BUCKETS, 2), np.int32)
    for chunk in iter_chunks(batches):
        text_idx, bucket = _extract_ngram_buckets(to_strings(chunk["text"]))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        np.add.at(counts.reshape(-1), 2 * bucket + is_toxic[text_idx], np.int32(1))
    nonzero = np.flatnonzero(counts.view(np.int64)).astype(np.int32)
    yield pa.record_batch(
        {"bucket": nonzero, "clean": counts[nonzero, 0], "toxic": counts[nonzero, 1]}
    )


def _compute_log_count_ratios(
    rows: DataFrame, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sorted buckets that pass the G-test, their log-count ratios and total count."""
    partial_counts_df = rows.mapInArrow(
        _count_buckets, "bucket int, clean int, toxic int"
    )
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    with staged(partial_counts_df.groupBy("bucket").agg(*sums)) as counts_df:
        clean, toxic = (total or 1 for total in counts_df.agg(*sums).first())
        priors = {"toxic": toxic / (clean + toxic), "clean": clean / (clean + toxic)}
        bucket_total = F.col("clean") + F.col("toxic")
        g_statistic = 2 * sum(
            F.when(
                F.col(name) > 0,
                F.col(name) * F.log(F.col(name) / (bucket_total * prior)),
            ).otherwise(0)
            for name, prior in priors.items()
        )
        smoothed_toxic, smoothed_clean = (
            F.col(name) / prior + SMOOTHING for name, prior in priors.items()
        )
        ratio = F.log(smoothed_toxic / smoothed_clean).alias("ratio")
        selected_df = counts_df.where(g_statistic >= min_g_statistic).select(
            "bucket", ratio, bucket_total.alias("both")
        )
        buckets, ratios, occurrences = map(
            np.array, selected_df.toArrow().sort_by("bucket").columns
        )
    return buckets, ratios, int(occurrences.sum())


def _collect_features(sample_df: DataFrame, buckets: np.ndarray) -> pa.Table:
    """Collect ``toxic`` and ``features`` for the sampled rows to the driver, sorted by ``draw``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(buckets)
        for chunk in iter_chunks(batches):
            text_idx, feature_ids = _extract_ngram_buckets(
                to_strings(chunk["text"]), feature_index
            )
            features = to_list_array(
                feature_ids.astype(np.int32),
                np.bincount(text_idx, minlength=len(chunk)),
            )
            yield chunk.select(["draw", "toxic"]).append_column("features", features)

    features_df = sample_df.mapInArrow(
        extract_features, "draw bigint, toxic boolean, features array<int>"
    )
    return features_df.toArrow().sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )
