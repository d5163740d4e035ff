"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.storage import Storage, literal_path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Storage(spark, _get_scratch_root(spark)).folder_until_exit(
        f"smeltery-{purpose}"
    )


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    # Rows can be very large, and by default Parquet buffers 100 before checking the page size.
    rows.write.option("parquet.page.size.row.check.min", 4).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(literal_path(f"{folder}/rows"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates its lineage and gives Spark accurate size statistics for choosing between a
    broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, create_scratch_folder(spark, "rows"))


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits.

    The data is read back through the ``reader`` session, if given.
    """
    spark = reader or rows.sparkSession
    with Storage(spark, _get_scratch_root(spark)).folder_for_block(
        "smeltery-staged"
    ) as folder:
        yield _write_and_read(spark, rows, folder)
