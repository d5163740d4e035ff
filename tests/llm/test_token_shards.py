import mmap
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from smeltery.llm.elias_fano import EliasFano
from smeltery.llm.token_shards import (
    Shard,
    read_manifest,
    read_token_shards,
    with_corpus_start,
    write_token_shards,
)
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.texts import documents, generate_text, with_conflicting_columns

# Synthetic edge cases: special tokens, unusual whitespace, combining marks and final sigmas.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "It's  e\u0301 \u0301x ΟΔΟΣ Σ\u00a0İ\x1c3.14\u2003,,\x0b\x00 日本語😀 we 're",
    "ab" * 3000,
    "McDonald, USA?! s. re; Über, naïve. x.y ...",
]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano.from_buffer(EliasFano.encode(values).to_bytes() + b"more")
    assert encoded.select(0, len(values)).tolist() == values
    assert [encoded[index] for index in range(len(encoded))] == values


def test_elias_fano_supports_random_access_in_near_optimal_space():
    gaps = np.random.default_rng(1).integers(0, 2000, 5120)
    gaps[1000:1700] = 0
    offsets = np.cumsum(gaps)
    encoded = EliasFano.encode(offsets)
    assert [encoded[index] for index in range(len(offsets))] == offsets.tolist()
    assert encoded.select(250, 1030).tolist() == offsets[250:1030].tolist()
    assert 8 * encoded.nbytes / len(offsets) < np.log2(gaps.mean()) + 2.2
    with pytest.raises(IndexError):
        encoded[len(offsets)]
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_shards_round_trip_token_ids(spark, tmp_path, name, by_word, end_id):
    rng = Random(1)
    corpus_dir = str(tmp_path / "a [corpus]")
    tokenizer_path = vocabulary_path(name)
    rows = [(3 * n, generate_text(rng, rng.randint(1, 60))) for n in range(200)]
    rows += [(5, text) for text in EDGE_CASE_TEXTS] + rows[:3]
    rows += [(-(2**63), "least"), (2**63 - 1, generate_text(rng, 60_000))]
    null_id_rows = [(None, "without an id")] * 2
    docs_df = documents(spark, [*null_id_rows, *rng.sample(rows, len(rows))])
    write_token_shards(
        with_conflicting_columns(docs_df),
        corpus_dir,
        tokenizer_path,
        end_id,
        by_word=by_word,
        shard_bytes=2000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows) + null_id_rows
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in sorted_rows
    ]
    result_rows = (
        with_corpus_start(read_token_shards(spark, corpus_dir), corpus_dir)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in result_rows] == [doc_id for doc_id, _ in sorted_rows]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in result_rows
    ] == expected_ids
    assert [row.start for row in result_rows] == [
        0,
        *accumulate(map(len, expected_ids[:-1])),
    ]

    mmap_ids = []
    manifest = read_manifest(spark, corpus_dir).orderBy("shard").collect()
    for entry in manifest:
        with open(f"{corpus_dir}/shards/{entry.file}", "rb") as file:
            shard = Shard.from_buffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            )
        mmap_ids += [shard[index].tolist() for index in range(len(shard))]
    assert mmap_ids == expected_ids and len(manifest) > 10


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_split_across_write_tasks(spark, tmp_path, doc_id):
    rng, corpus_dir = Random(2), str(tmp_path)
    docs_df = documents(spark, [(doc_id, generate_text(rng, 5)) for _ in range(400)])
    write_token_shards(docs_df, corpus_dir, vocabulary_path("word_bpe_49k.json"), 1)
    manifest = read_manifest(spark, corpus_dir).collect()
    assert all(
        entry.first_doc_id == doc_id and entry.documents < 100 for entry in manifest
    )
    assert [row.doc_id for row in read_token_shards(spark, corpus_dir).collect()] == [
        doc_id
    ] * 400


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    corpus_dir = str(tmp_path)
    write_token_shards(
        documents(spark, []), corpus_dir, vocabulary_path("word_bpe_49k.json"), 1
    )
    assert (
        with_corpus_start(read_token_shards(spark, corpus_dir), corpus_dir).collect()
        == []
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(PythonException, match="keeps white space"):
        write_token_shards(
            documents(spark, [(1, "a")]), str(tmp_path), tokenizer_path, 1, by_word=True
        )
