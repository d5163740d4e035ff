"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.decontamination import find_contamination
from smeltery.llm.embeddings import link_embeddings
from smeltery.llm.frames import text_or_empty
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.mixing import mix_sources
from smeltery.llm.passages import remove_repeated_passages
from smeltery.llm.simhash import simhash_groups
from smeltery.llm.token_counts import max_prefix_length, count_prefix_tokens
from smeltery.llm.token_shards import (
    read_token_shards,
    with_corpus_start,
    write_token_shards,
)
from smeltery.llm.toxicity import get_labelled_texts, score_toxicity, train_toxicity
from smeltery.llm.url_reputation import UrlRule, filter_urls, mentions_any
from smeltery.llm.vocabularies import vocabulary_path
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.storage import literal_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# A page that mentions any of these terms counts against its host's reputation.
SPAM_TERMS = "bets", "casino", "pills", "porn", "spam", "viagra"

TOXICITY_THRESHOLD = 0.7
SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 3}
MIN_COSINE = 0.93
MIX_SETTINGS = {"weights": (5, 2, 1), "max_epochs": 3, "budget_share": 1.0}

COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Config key for a new token shard directory. If unset, shards last only until the application ends.
SHARD_FOLDER_SETTING = "spark.smeltery.tokenShards"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents that are not held out, then score every document."""
    training_data = get_labelled_texts(docs, labels.where(~is_held_out()))
    return score_toxicity(docs, train_toxicity(training_data), TOXICITY_THRESHOLD)


def write_and_digest_shards(docs: DataFrame) -> DataFrame:
    """Write token shards and read them back to get each document's offset, length and checksum."""
    spark = docs.sparkSession
    shard_dir = spark.conf.get(SHARD_FOLDER_SETTING, None) or create_scratch_folder(
        spark, "tokens"
    )
    tokenizer_path = vocabulary_path(SHARD_TOKENIZER)
    write_token_shards(docs, shard_dir, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    digests = read_token_shards(spark, shard_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return with_corpus_start(digests, shard_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    spam_labels = pages.select("url", mentions_any("html", SPAM_TERMS).alias("bad"))
    classified = filter_urls(pages, spam_labels, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the overlapping word count and item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.select("doc_id", "contaminated", "overlap_words", "item_ids")


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the binary token shards and its token id checksum."""
    return write_and_digest_shards(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_toxicity(docs, labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in one context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    return count_prefix_tokens(docs_with_size, vocabulary_path(COUNTING_MODEL)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    has_repeats = (F.col("removed_words") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_words", "passages", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), **MIX_SETTINGS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    linked = link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")
