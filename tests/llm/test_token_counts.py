from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from smeltery.llm import token_counts
from smeltery.llm.token_counts import (
    PrefixTokenCounter,
    count_prefix_tokens,
    tokens_in_prefix,
    truncated_text,
)
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "<s>",
    "</s>",
    "<unk>",
    "<0x0A>",
    "the",
    "inter",
    "nation",
    "al",
    "aaaa",
    "====",
    "-",
    ");",
    "0",
    "日本",
    "語",
    "😀",
    "\U0001f9ff",
    "e\u0301",
    "\x00",
]


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return PrefixTokenCounter(Path(model_path).read_bytes())


def count_tokens_per_prefix(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map("".join)
)
def test_prefix_counts_match_sentencepiece(counter, library, text):
    assert counter.counts(text).tolist() == count_tokens_per_prefix(library, text)


def test_counts_for_random_pieces_are_exact_when_cache_is_full(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CACHED_ENDINGS", 8)
    rng = Random(1)
    for _ in range(500):
        text = "".join(
            library.id_to_piece(rng.choices(range(library.get_piece_size()), k=10))
        )
        text = text.replace("▁", rng.choice(["", " "]))
        assert counter.counts(text).tolist() == count_tokens_per_prefix(library, text)


def test_stored_counts_support_prefix_lookup_and_truncation(
    spark, tmp_path, library, model_path
):
    rng = Random(2)
    texts = [
        None,
        "",
        "a",
        "😀 internationalization",
        *(generate_text(rng, 12) for _ in range(20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts] * 2)
    )
    count_prefix_tokens(docs_df, model_path).write.parquet(
        output_dir := str(tmp_path / "counts")
    )
    derived_cols = {"at_ten": tokens_in_prefix(10), "cut": truncated_text(3)}
    result_rows = spark.read.parquet(output_dir).withColumns(derived_cols).collect()
    assert len(result_rows) == 2 * len(texts)
    for row in result_rows:
        counts = count_tokens_per_prefix(library, row.text or "")
        max_length = max(end for end, count in enumerate(counts) if count <= 3)
        assert (row.prefix_tokens, row.n_tokens) == (counts, counts[-1])
        assert (row.at_ten, row.cut) == (
            counts[:11][-1],
            row.text and row.text[:max_length],
        )
    assert_conflicting_columns_preserved(result_rows)


def test_long_texts_and_words_are_counted_without_truncation(
    spark, library, model_path
):
    texts = [generate_text(Random(3), 150_000), "ab" * 100_000, " " * 50_000]
    counts_df = count_prefix_tokens(documents(spark, enumerate(texts)), model_path)
    expected = {doc_id: len(library.encode(text)) for doc_id, text in enumerate(texts)}
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_prefix_tokens(documents(spark, []), model_path).collect() == []
