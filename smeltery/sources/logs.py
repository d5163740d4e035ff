"""Append-only log tables shared by multiple jobs."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.catalog import CatalogTable
from smeltery.sources.storage import Storage, literal_path
from smeltery.sources.table import FILES_PER_MICRO_BATCH

_insert_lock = threading.Lock()


class FolderLog:
    """A log that writes each append to a unique Parquet folder, so applications never conflict.

    The folder has an underscore prefix, which Spark's readers ignore, until the write completes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._storage = Storage(spark, path)
        self._storage.make_folder(path)

    def append(self, df: DataFrame) -> None:
        folder_name = uuid.uuid4().hex
        df.write.parquet(f"{self._path}/_{folder_name}")
        self._storage.move(
            f"{self._path}/_{folder_name}", f"{self._path}/{folder_name}"
        )

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(literal_path(self._path), recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        reader = reader.option("maxFilesPerTrigger", FILES_PER_MICRO_BATCH)
        return reader.parquet(literal_path(self._path), recursiveFileLookup=True)


class CatalogLog:
    """A catalog-backed log. Inserts hold a lock because concurrent Parquet inserts would conflict."""

    def __init__(self, table: CatalogTable, schema: str):
        with _insert_lock:
            table.create(schema)
        self._table = table
        self.read, self.stream = table.read, table.stream

    def append(self, df: DataFrame) -> None:
        with _insert_lock:
            df.select(self.read().columns).write.insertInto(self._table.name)


Log = FolderLog | CatalogLog
