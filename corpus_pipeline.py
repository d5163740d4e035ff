"""Pipeline that converts raw documents into binary token shards for training.

    spark-submit corpus_pipeline.py <corpus tables directory> <new shard output directory>

Each stage consumes the output of the previous one. Stage outputs are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor only requires recomputing part of one stage.

Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output. Handling of null ids, null texts and duplicate rows is defined by each
stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm import queries
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.frames import filter_preserving_columns
from smeltery.llm.mixing import mix_sources, repeat_documents
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.session import build_session, eager_shuffle_cleanup
from smeltery.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. No-op without labels."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return filter_preserving_columns(
        docs,
        lambda df: queries.with_toxicity(df, labels).where("predicted = 0"),
        reads=["doc_id", "text"],
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_SETTINGS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark).where("NOT contaminated"),
        reads=["doc_id", "text"],
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document 0 to 3 times with the same id."""
    return filter_preserving_columns(
        docs,
        lambda df: repeat_documents(mix_sources(df, **queries.MIX_SETTINGS)),
        reads=["doc_id", "text", "source"],
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each row's location, length and checksum."""
    return queries.write_and_digest_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("shards", help="new folder for the token shards")
    args = parser.parse_args()
    spark = build_session(
        "corpus pipeline", {queries.SHARD_FOLDER_SETTING: args.shards}
    )
    run(spark, args.tables).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
