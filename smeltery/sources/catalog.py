"""Standard Spark catalog tables, readable by name from any client."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.errors import WriteConflict
from smeltery.functions.columns import sql_literal, quoted
from smeltery.sources.local import create_empty_df
from smeltery.sources.storage import literal_path
from smeltery.sources.table import (
    FILES_PER_MICRO_BATCH,
    TARGET_FILE_BYTES,
    ProgressMarkers,
    Table,
    TableVersion,
    align_to_schema,
    observe_row_count,
)

# Table property that stores the version number and progress markers.
PROGRESS_PROPERTY = "smeltery.progress"


class CatalogTable(Table):
    """Catalog table ``name`` in the already quoted ``schema``. It may have been created externally.

    Write atomicity depends on the table format. Progress markers are recorded just after the write.
    """

    def __init__(self, spark: SparkSession, schema: str, name: str):
        self.spark = spark
        self.name = f"{schema}.{quoted(name)}"
        self._schema = schema

    def version(self) -> TableVersion:
        if not self.exists():
            return TableVersion()
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        progress = json.loads(properties.get(PROGRESS_PROPERTY, '{"number": 1}'))
        return TableVersion(schema=self.read().schema, **progress)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"There is no table {self.name}")
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", FILES_PER_MICRO_BATCH
        )
        return reader.table(self.name)

    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        if not self.exists():
            empty_df = create_empty_df(self.spark, schema)
            empty_df.write.saveAsTable(
                self.name, mode="ignore", partitionBy=partition_by
            )
            self._record(TableVersion(partition_by=partition_by), None)
        return self

    def adopt(self, parquet_path: str, schema: str) -> Table:
        df = self.spark.read.schema(schema).parquet(literal_path(parquet_path))
        df.write.saveAsTable(self.name)
        return self

    def append(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        *,
        based_on: TableVersion | None = None,
    ) -> int:
        base = self._unchanged_since(based_on)
        if not base.number:
            return self.overwrite(rows, marks, based_on=base)
        rows, observation = observe_row_count(
            align_to_schema(rows, base.schema, allow_new_types=False)
        )
        if new_columns := rows.dtypes[len(base.schema) :]:
            columns_ddl = ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in new_columns
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
        rows.selectExpr(
            [quoted(name) for name in self.read().columns]
        ).write.insertInto(self.name)
        self._record(base, marks)
        return observation.get["rows"]

    def overwrite(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        *,
        keep_columns: bool = False,
        based_on: TableVersion | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        An existing table is overwritten via a staging table, so a failure to compute the rows
        leaves it unchanged. If the overwrite itself fails, the staging table is retained.
        """
        base = self._unchanged_since(based_on)
        if keep_columns:
            rows = align_to_schema(rows, base.schema, allow_new_types=True)
        rows, observation = observe_row_count(rows)
        if base.number:
            rows.write.saveAsTable(
                staging_table := f"{self._schema}.staged_{uuid.uuid4().hex}"
            )
            self._replace(self.spark.table(staging_table), base, marks)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            self._replace(rows, base, marks)
        return observation.get["rows"]

    def overwrite_from(
        self,
        folder: str,
        schema: StructType,
        marks: ProgressMarkers,
        *,
        keep_columns: bool = False,
    ) -> None:
        base = self.version()
        df = self.spark.read.schema(schema).parquet(literal_path(folder))
        if keep_columns:
            df = align_to_schema(df, base.schema, allow_new_types=True)
        self._replace(df, base, marks)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        base, df = self.version(), self.read()
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        file_count, total_bytes = files.selectExpr("count(*)", "sum(file_size)").first()
        if (
            file_count
            and (target_count := math.ceil(total_bytes / target_bytes)) < file_count
        ):
            self.overwrite(df.coalesce(target_count), based_on=base)

    def _replace(
        self, df: DataFrame, base: TableVersion, marks: ProgressMarkers | None
    ) -> None:
        """Replace the data. If the schema is unchanged, keep the format, location and grants."""
        if df.schema.simpleString() == base.schema.simpleString():
            df.write.insertInto(self.name, overwrite=True)
        else:
            columns = self.spark.catalog.listColumns(self.name) if base.number else []
            partition_columns = [
                column.name for column in columns if column.isPartition
            ]
            df.write.saveAsTable(
                self.name, mode="overwrite", partitionBy=partition_columns
            )
        self._record(base, marks)

    def _unchanged_since(self, based_on: TableVersion | None) -> TableVersion:
        current = self.version()
        if based_on and based_on.number != current.number:
            raise WriteConflict(self.name)
        return current

    def _record(self, base: TableVersion, marks: ProgressMarkers | None) -> None:
        version = base.followed_by(base.schema, (), marks)
        progress = {
            key: getattr(version, key) for key in ("number", "marks", "partition_by")
        }
        property_sql = (
            f"{sql_literal(PROGRESS_PROPERTY)} = {sql_literal(json.dumps(progress))}"
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({property_sql})")
