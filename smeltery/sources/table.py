"""The table interface and a Parquet folder implementation with atomic writes.

Spark cannot safely overwrite a Parquet folder that it is reading, and a failed append leaves
partial output. Each write is therefore a plain ``DataFrame.write.parquet`` to a new folder, which
becomes visible only when it is committed in a small manifest file::

    sales/written/0000000001-5f0c2a9e/part-*.parquet
    sales/appended/0000000002-b41d77c3/part-*.parquet
    sales/_versions/0000000002.json

Folders are moved under ``appended`` only after commit, so streams can safely read from there.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from smeltery.errors import WriteConflict
from smeltery.functions.columns import quoted
from smeltery.sources.storage import Storage, literal_path

TARGET_FILE_BYTES = 128 * 1024**2
FILES_PER_MICRO_BATCH = 1000

# Named markers of a job's progress, such as the last processed load, committed with the data.
ProgressMarkers = Mapping[str, int | str]

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. ``partition_by`` names a non-null integer column."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    marks: ProgressMarkers = field(default_factory=dict)
    partition_by: str | None = None

    def followed_by(
        self,
        schema: StructType,
        folders: Sequence[str],
        markers: ProgressMarkers | None,
    ) -> TableVersion:
        markers = {**self.marks, **(markers or {})}
        return TableVersion(
            self.number + 1, schema, folders, markers, self.partition_by
        )


class Table(ABC):
    """The interface that jobs use to read and write tables.

    When a write is derived from the table itself, pass the version that was read as ``based_on``.
    The write then raises :class:`WriteConflict` if the table has changed since that version.
    """

    spark: SparkSession

    @abstractmethod
    def version(self) -> TableVersion:
        """Return the latest version. Its number is 0 if the table does not exist."""

    def exists(self) -> bool:
        return self.version().number > 0

    def mark(self, name: str, default: int | str | None = None) -> int | str | None:
        return self.version().marks.get(name, default)

    @abstractmethod
    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the latest version of the table, or a ``version`` that was just looked up."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows appended to the table."""

    @abstractmethod
    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def adopt(self, parquet_path: str, schema: str) -> Table:
        """Create the table from existing Parquet files without modifying them."""

    @abstractmethod
    def append(
        self,
        df: DataFrame,
        markers: ProgressMarkers | None = None,
        *,
        based_on: TableVersion | None = None,
    ) -> int:
        """Append rows and return the row count. New columns are added; missing ones are null."""

    @abstractmethod
    def overwrite(
        self,
        df: DataFrame,
        markers: ProgressMarkers | None = None,
        *,
        keep_columns: bool = False,
        based_on: TableVersion | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        With ``keep_columns``, existing columns missing from ``df`` are kept and filled with null.
        """

    @abstractmethod
    def overwrite_from(
        self,
        folder: str,
        schema: StructType,
        markers: ProgressMarkers,
        *,
        keep_columns: bool = False,
    ) -> None:
        """Overwrite the table from a Parquet folder the caller wrote, taking ownership of it."""

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        markers: ProgressMarkers | None,
        based_on: TableVersion,
    ) -> None:
        """Overwrite the given partitions. Every row in ``df`` must belong to one of them."""
        unchanged_df = self.read(based_on).where(
            ~F.col(based_on.partition_by).isin(list(partitions))
        )
        self.overwrite(
            unchanged_df.unionByName(df, allowMissingColumns=True),
            markers,
            based_on=based_on,
        )

    @abstractmethod
    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files into files of about ``target_bytes``."""

    def file_count(self) -> int:
        return len(self.read().inputFiles())

    def superseded(self) -> list[str]:
        """List folders from superseded or failed writes, for the owner's retention job to delete."""
        return []


class FolderTable(Table):
    """A table stored under ``path``. Reads are snapshots, unaffected by later writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark, path)
        self._seen = TableVersion()

    def version(self) -> TableVersion:
        # Versions are consecutive, so exponential search finds the latest without listing files.
        number, step = self._seen.number, 1
        while step:
            if self._storage.exists(self._pointer(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._seen.number:
            manifest = json.loads(self._storage.read_text(self._pointer(number)))
            self._settle(
                TableVersion(
                    **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
                )
            )
        return self._seen

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        reader = self.spark.read.schema(version.schema)
        return reader.parquet(
            *(literal_path(self._location(name)) for name in version.folders)
        )

    def stream(self) -> DataFrame:
        self._storage.make_folder(folder := f"{self.path}/appended")
        reader = self.spark.readStream.schema(self.read().schema)
        reader = reader.option("maxFilesPerTrigger", FILES_PER_MICRO_BATCH)
        return reader.parquet(literal_path(folder), recursiveFileLookup=True)

    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        if not self.exists():
            with suppress(WriteConflict):
                self._publish(
                    TableVersion(1, as_struct(schema), partition_by=partition_by)
                )
        return self

    def adopt(self, parquet_path: str, schema: str) -> Table:
        location = Storage(self.spark, parquet_path).absolute(parquet_path)
        self._publish(TableVersion(1, as_struct(schema), [location]))
        return self

    def append(
        self,
        df: DataFrame,
        markers: ProgressMarkers | None = None,
        *,
        based_on: TableVersion | None = None,
    ) -> int:
        base = based_on or self.version()
        df = align_to_schema(df, base.schema, allow_new_types=False)
        new_folders, row_count = self._write(df, base)
        appended_folders = [
            name.replace("written/", "appended/", 1) for name in new_folders
        ]
        schema = StructType(base.schema.fields + df.schema.fields[len(base.schema) :])
        self._publish(
            base.followed_by(schema, [*base.folders, *appended_folders], markers)
        )
        return row_count

    def overwrite(
        self,
        df: DataFrame,
        markers: ProgressMarkers | None = None,
        *,
        keep_columns: bool = False,
        based_on: TableVersion | None = None,
    ) -> int:
        base = based_on or self.version()
        if keep_columns:
            df = align_to_schema(df, base.schema, allow_new_types=True)
        new_folders, row_count = self._write(df, base)
        self._publish(base.followed_by(df.schema, new_folders, markers))
        return row_count

    def overwrite_from(
        self,
        folder: str,
        schema: StructType,
        markers: ProgressMarkers,
        *,
        keep_columns: bool = False,
    ) -> None:
        base = self.version()
        self._storage.move(folder, self._location(name := self._new_name(base)))
        schema = _merge_schemas(base.schema, schema) if keep_columns else schema
        self._publish(base.followed_by(schema, [name], markers))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        markers: ProgressMarkers | None,
        based_on: TableVersion,
    ) -> None:
        df = align_to_schema(df, based_on.schema, allow_new_types=False)
        replaced_folders = {f"_in={partition}" for partition in partitions}
        unchanged_folders = [
            name
            for name in based_on.folders
            if name.rpartition("/")[2] not in replaced_folders
        ]
        new_folders, _ = self._write(df, based_on)
        self._publish(
            based_on.followed_by(df.schema, [*unchanged_folders, *new_folders], markers)
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        base = self.version()
        usage = {
            name: self._storage.usage(self._location(name)) for name in base.folders
        }
        to_compact = [
            name
            for name, (num_files, size) in usage.items()
            if size < num_files * target_bytes / 2
        ]
        target_file_count = max(
            1, math.ceil(sum(usage[name][1] for name in to_compact) / target_bytes)
        )
        if target_file_count < sum(usage[name][0] for name in to_compact):
            new_folders, _ = self._write(
                self.read(replace(base, folders=to_compact)).coalesce(
                    target_file_count
                ),
                base,
            )
            unchanged_folders = [
                name for name in base.folders if name not in to_compact
            ]
            self._publish(
                base.followed_by(base.schema, [*unchanged_folders, *new_folders], None)
            )

    def superseded(self) -> list[str]:
        current = self.version()
        active_folders = {name.partition("/_in=")[0] for name in current.folders}
        candidates = [
            f"{parent}/{name}"
            for parent in ("appended", "written")
            for name in self._storage.names(f"{self.path}/{parent}")
            if name < f"{current.number + 1:010}"
        ]
        return [
            self._location(name) for name in candidates if name not in active_folders
        ]

    def _location(self, name: str) -> str:
        """Resolve a folder name. External folders are full URIs; others are relative to the table."""
        return name if ":" in name else f"{self.path}/{name}"

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010}.json"

    def _new_name(self, base: TableVersion) -> str:
        return f"written/{base.number + 1:010}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, base: TableVersion) -> tuple[list[str], int]:
        """Write one uncommitted folder per partition and return the folders and row count."""
        name = self._new_name(base)
        if not base.partition_by:
            df, observation = observe_row_count(df)
            df.write.parquet(self._location(name))
            return [name] if observation.get["rows"] else [], observation.get["rows"]
        # Keep the column in the files too, so scans can skip other partitions using file statistics.
        partitioned_df = df.withColumn("_in", F.col(base.partition_by))
        df, observation = observe_row_count(partitioned_df.hint("rebalance", "_in"))
        df.write.parquet(self._location(name), partitionBy="_in")
        partition_folders = [
            folder
            for folder in self._storage.names(self._location(name))
            if "=" in folder
        ]
        return [f"{name}/{folder}" for folder in partition_folders], observation.get[
            "rows"
        ]

    def _publish(self, version: TableVersion) -> None:
        manifest = json.dumps({**vars(version), "schema": version.schema.jsonValue()})
        with _publish_lock:
            if not self._storage.create_file(
                self._pointer(version.number), manifest.encode()
            ):
                raise WriteConflict(self.path)
        self._settle(version)

    def _settle(self, version: TableVersion) -> None:
        """Move any committed append under ``appended`` and cache the version.

        This also recovers an append whose writer stopped between the commit and the move.
        """
        latest_folder = (
            version.folders[-1].partition("/_in=")[0] if version.folders else ""
        )
        if latest_folder.startswith("appended/"):
            pending_path = self._location(
                latest_folder.replace("appended/", "written/", 1)
            )
            with _publish_lock:
                if self._storage.exists(pending_path):
                    self._storage.move(pending_path, self._location(latest_folder))
        self._seen = version


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that reports its count as ``rows`` once written.

    Rows are counted in the final stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    return df.observe(observation, F.expr("count(*) AS rows")), observation


def align_to_schema(
    df: DataFrame, target_schema: StructType, *, allow_new_types: bool
) -> DataFrame:
    """Select the target columns in order, followed by any new ones. Missing columns are null."""
    source_fields = {column.name.lower(): column for column in df.schema}
    for column in target_schema:
        source_field = source_fields.get(column.name.lower(), column)
        if (
            source_field.dataType.simpleString() != column.dataType.simpleString()
            and not allow_new_types
        ):
            raise TypeError(
                f"Cannot append {source_field.simpleString()} to {column.simpleString()}"
            )

    def build_expr(column: StructField) -> str:
        if column.name.lower() in source_fields:
            return quoted(source_fields[column.name.lower()].name)
        return f"CAST(NULL AS {column.dataType.simpleString()})"

    merged_schema = _merge_schemas(target_schema, df.schema)
    return df.selectExpr(
        [f"{build_expr(column)} AS {quoted(column.name)}" for column in merged_schema]
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return existing columns followed by new ones, using the incoming type for shared columns."""
    unmatched = {column.name.lower(): column for column in incoming}
    matched = [
        (column.name, unmatched.pop(column.name.lower(), column)) for column in existing
    ]
    existing_fields = [
        StructField(name, source.dataType, metadata=source.metadata)
        for name, source in matched
    ]
    return StructType([*existing_fields, *unmatched.values()])
