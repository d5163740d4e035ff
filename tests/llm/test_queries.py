"""Validate queries on the sample tables against reference SQL, tokenizer libraries and held-out labels."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smeltery.definitions import build_sql_definition
from smeltery.llm import queries
from smeltery.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.samples import collect_sorted_tuples


def run_sql_definition(name, table, data_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return conn.sql(build_sql_definition(name)).to_arrow_table()


@pytest.fixture(scope="module")
def texts(sample_extract):
    table = pq.read_table(f"{sample_extract}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def test_url_rules_match_sql_definition(spark, sample_extract):
    verdicts_df = queries.url_verdicts(spark, sample_extract)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    expected = run_sql_definition("url_rule_verdicts", "pages", sample_extract)
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )


def test_mix_targets_match_sql_definition(spark, sample_extract):
    expected = run_sql_definition("source_mix_targets", "documents", sample_extract)
    mixed_df = queries.source_mix(spark, sample_extract)
    assert_same_rows(mixed_df.select(expected.column_names), expected)


def test_shard_digests_match_full_text_tokenization(spark, sample_extract, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.SHARD_TOKENIZER))
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded_docs]
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert collect_sorted_tuples(
        queries.token_shard_digests(spark, sample_extract)
    ) == list(expected)


def test_token_counts_match_sentencepiece(spark, sample_extract, texts):
    model = SentencePieceProcessor(model_file=vocabulary_path(queries.COUNTING_MODEL))
    result_rows = queries.token_counts(spark, sample_extract).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(model.encode(text)),
        )
        assert (
            row.over_limit
            == (row.n_tokens > 4096)
            == (row.chars_within_limit < len(text))
        )
        assert len(model.encode(text[: row.chars_within_limit])) <= 4096


def test_documents_containing_a_full_benchmark_item_are_contaminated(
    spark, sample_extract, texts
):
    items = pq.read_table(f"{sample_extract}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated_rows = (
        queries.benchmark_overlaps(spark, sample_extract)
        .where("contaminated")
        .collect()
    )
    assert set() < exact_match_ids <= {row.doc_id for row in contaminated_rows}
    assert len(contaminated_rows) < 1.5 * len(exact_match_ids)


def test_detects_toxicity_in_held_out_documents(spark, large_extract):
    labels_df = queries.read_corpus_table(spark, large_extract, "labels")
    scored_rows = (
        queries.toxicity_scores(spark, large_extract)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in scored_rows if row.held_out]
    ).T
    assert predicted[toxic == 1].mean() >= 0.9
    assert predicted[toxic == 0].mean() <= 0.01
