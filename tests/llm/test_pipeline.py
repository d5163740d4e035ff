from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from smeltery.llm.queries import SHARD_FOLDER_SETTING
from smeltery.llm.token_shards import read_manifest
from smeltery.sources.scratch import materialize
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_arrow_table

# Synthetic placeholder for toxic content.
TOXIC_PHRASE = "zorvx quibch"


def write_tables(data_dir, documents, labels=(), benchmark=()):
    tables = {
        "documents": make_arrow_table(
            "doc_id bigint, text string, source string", documents
        ),
        "labels": make_arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 20)
    rows = [
        (n, generate_text(rng, 60), "large" if n % 10 else "a few") for n in range(100)
    ]
    rows += [
        (n, f"{generate_text(rng, 60)} {TOXIC_PHRASE}", "large")
        for n in range(100, 140)
    ]
    rows += [
        (140, rows[3][1].title(), None),
        (141, f"{generate_text(rng, 40)} {benchmark_text}", "large"),
    ]
    rows += [
        (142, None, None),
        (143, "", "large"),
        (None, generate_text(rng, 9), None),
        rows[0],
    ]
    labels = [(n, int(n >= 100)) for n in range(20, 135)] + [(5, None)]
    data_dir = write_tables(tmp_path, rows, labels, [(1, benchmark_text)])
    conflicting_columns = dict.fromkeys(
        ["predicted", "contaminated", "copies", "size"], F.lit("own")
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    docs_df = docs_df.withColumns(conflicting_columns)

    input_columns = docs_df.columns
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_rows = docs_df.collect()
        assert docs_df.columns == input_columns
        assert {row[name] for row in stage_rows for name in conflicting_columns} == {
            "own"
        }
        assert_conflicting_columns_preserved(stage_rows)
        id_counts.append(Counter(row.doc_id for row in stage_rows))
    input_ids, non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = id_counts
    assert set(input_ids - non_toxic_ids) == set(range(100, 140))
    assert set(non_toxic_ids - deduped_ids) == {0, 140, 143} and deduped_ids[0] == 1
    assert set(deduped_ids - decontaminated_ids) == {141}
    assert mixed_ids.keys() < decontaminated_ids.keys() and {
        mixed_ids[n] for n in range(0, 100, 10)
    } == {3}

    written_rows = (
        corpus_pipeline.write_tokens(spark, docs_df, data_dir)
        .orderBy("start")
        .collect()
    )
    null_ids = [None] * mixed_ids.pop(None)
    assert [row.doc_id for row in written_rows] == sorted(
        mixed_ids.elements()
    ) + null_ids
    assert [row.start for row in written_rows[1:]] == [
        *accumulate(row.n_tokens for row in written_rows[:-1])
    ]


def test_writes_very_long_document_to_configured_shard_dir(spark, tmp_path, configure):
    configure(SHARD_FOLDER_SETTING, shard_dir := str(tmp_path / "shards"))
    data_dir = write_tables(tmp_path, [(1, "a " * 300_000, None)])
    assert [row.n_tokens for row in corpus_pipeline.run(spark, data_dir).collect()] == [
        300_001
    ]
    assert read_manifest(spark, shard_dir).first().tokens == 300_001


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
