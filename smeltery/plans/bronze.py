"""Bronze ingestion: append each raw CSV file to its table exactly once."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec
from smeltery.entities import (
    AUDIT_COLUMNS,
    FILE_NAME,
    FILE_PATH,
    LOAD_TIME,
    TYPE_MASKS,
    to_ddl,
)
from smeltery.functions import csv_text
from smeltery.functions.columns import sql_literal, quoted
from smeltery.plans.runlog import SUCCESS, RunLog
from smeltery.session import run_concurrently
from smeltery.sources.csv_files import CsvFiles, open_csv_files
from smeltery.sources.files import file_name, list_files
from smeltery.sources.lake import Lake
from smeltery.sources.table import TableVersion

LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
FILES_PER_BATCH = 20_000

# A file overwritten in place is treated as a new file.
_FILE_IDENTITY = ["location", "modified_at", "bytes"]
_LEDGER_SCHEMA = """file_path string, location string, modified_at bigint, bytes bigint,
    batch bigint, load_time string"""

LedgerEntry = Mapping[str, str | int]


def cast_columns(
    raw_df: DataFrame, types: Mapping[str, str], inferred_cols: Collection[str]
) -> DataFrame:
    """Cast string columns to the data types given in ``types``.

    Columns in ``inferred_cols`` may later be widened, up to string. Values that do not round-trip,
    such as ``007``, therefore keep their raw string in the JSON object ``ctrl_spellings``.
    """
    cast_exprs = {
        name: csv_text.try_cast_text(quoted(name), data_type)
        for name, data_type in types.items()
    }
    select_exprs = [
        f"{cast_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in raw_df.columns
    ]
    if inferred_cols:
        raw_string_fields = ", ".join(
            f"{sql_literal(name)}, if(string({cast_exprs[name]}) != {quoted(name)}, {quoted(name)}, NULL)"
            for name in sorted(inferred_cols)
        )
        select_exprs.append(
            f"nullif(to_json(named_struct({raw_string_fields})), '{{}}') AS {TYPE_MASKS}"
        )
    return raw_df.selectExpr(*select_exprs)


def restore_raw_strings(
    typed_df: DataFrame, inferred_cols: Collection[str]
) -> DataFrame:
    """Restore the raw strings of ``inferred_cols``, reversing :func:`cast_columns`."""
    raw_strings = F.from_json(TYPE_MASKS, "map<string, string>")
    restored_cols = {
        name: F.coalesce(raw_strings[name], F.col(quoted(name)).cast("string"))
        for name in inferred_cols
    }
    return typed_df.withColumns(restored_cols).drop(TYPE_MASKS)


@dataclass(frozen=True)
class LoadResult:
    """Summary of one load into a bronze table."""

    files: int
    rows: int
    new_columns: list[str]


class BronzeLoader:
    """Incrementally loads new files into one bronze table.

    Files are processed in numbered batches. Each batch is first recorded in a ledger, then its rows
    are committed with the batch number. After an interruption, a ledger that is ahead of the table
    identifies exactly which files to retry. If two loaders run concurrently, the slower one fails.

    A column's type comes from the table's initial schema, ``types`` or the retail model; values
    that cannot be cast become null. Other columns get the narrowest type that fits all values seen
    so far, and are widened when a later file requires it. Inferred columns therefore lose no
    values, and the result is independent of file order and batching.
    """

    def __init__(
        self,
        lake: Lake,
        spec: TableSpec,
        types: Mapping[str, str] | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.table = spec.bronze(lake).create(to_ddl(AUDIT_COLUMNS))
        ledger_name = f"files_{spec.bronze_schema}_{spec.bronze_table}"
        self.ledger = lake.table("log", ledger_name).create(_LEDGER_SCHEMA)
        self._file_name = spec.file_name
        self._declared = {**spec.columns, **(types or {})}
        self._files_per_batch = files_per_batch
        self._marks_follow_rows = bool(lake.catalog)

    def load(self, listing_df: DataFrame, load_time: str | None = None) -> LoadResult:
        """Load this table's new files from ``listing_df``, as returned by ``list_files``."""
        load_timestamp = (
            datetime.strptime(load_time, LOAD_TIME_FORMAT)
            if load_time
            else datetime.now(UTC)
        )
        existing_cols = {*self.table.version().schema.names, TYPE_MASKS}
        loaded_paths, row_count = set(), 0
        for entries, base_version in self._batches(
            listing_df, load_timestamp.strftime(LOAD_TIME_FORMAT)
        ):
            locations = [entry["location"] for entry in entries]
            with open_csv_files(self.table.spark, locations) as files:
                row_count += self._append(files, entries[0], base_version)
            loaded_paths.update(entry["file_path"] for entry in entries)
        new_cols = [
            name
            for name in self.table.version().schema.names
            if name not in existing_cols
        ]
        return LoadResult(len(loaded_paths), row_count, new_cols)

    def _batches(
        self, listing_df: DataFrame, load_time: str
    ) -> Iterator[tuple[list[LedgerEntry], TableVersion]]:
        """Yield each pending batch's ledger entries and the table version preceding it."""
        table_version = self.table.version()
        ledger_version = self.ledger.version()
        ledger_df = self.ledger.read(ledger_version)
        if _last_batch(ledger_version) > _last_batch(table_version):
            pending_df = ledger_df.where(F.col("batch") == _last_batch(ledger_version))
            if self._marks_follow_rows and self._has_rows_of(pending_df):
                self.table.append(
                    self.table.read().limit(0), {"batch": _last_batch(ledger_version)}
                )
            else:
                yield pending_df.toArrow().to_pylist(), table_version

        files_df = listing_df.where(file_name("file_path") == self._file_name)
        new_files_df = (
            files_df.join(ledger_df, _FILE_IDENTITY, "anti")
            if _last_batch(ledger_version)
            else files_df
        )
        # Compare the listing with the ledger once, then fetch the result one partition at a time.
        new_files = (
            row.asDict() for row in new_files_df.hint("rebalance").toLocalIterator()
        )
        while batch_files := list(islice(new_files, self._files_per_batch)):
            markers = {"batch": _last_batch(ledger_version) + 1}
            entries = [
                {**file, **markers, "load_time": load_time} for file in batch_files
            ]
            table_version = self.table.version()
            entries_df = self.ledger.spark.createDataFrame(
                pa.Table.from_pylist(entries)
            ).coalesce(1)
            self.ledger.append(entries_df, markers, based_on=ledger_version)
            ledger_version = self.ledger.version()
            yield entries, table_version

    def _has_rows_of(self, entries_df: DataFrame) -> bool:
        load_keys_df = entries_df.selectExpr(
            f"file_path AS {FILE_PATH}", f"load_time AS {LOAD_TIME}"
        )
        return (
            not self.table.read()
            .join(load_keys_df, [FILE_PATH, LOAD_TIME], "semi")
            .isEmpty()
        )

    def _append(
        self, files: CsvFiles, entry: LedgerEntry, base_version: TableVersion
    ) -> int:
        existing_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in base_version.schema
            if field.name not in (*AUDIT_COLUMNS, TYPE_MASKS)
        }
        new_types = {
            name: self._declared.get(name)
            for name in files.columns()
            if name not in existing_types
        }
        existing_masks = inferred_columns(base_version)
        batch_masks = files.fitting_types(
            [*existing_masks, *(name for name in new_types if not new_types[name])]
        )
        masks = {
            name: csv_text.intersect_type_masks(
                existing_masks.get(name), batch_masks[name]
            )
            for name in batch_masks
        }
        inferred_types = {
            name: csv_text.narrowest_type_from_mask(masks[name]) for name in masks
        }

        if any(inferred_types[name] != existing_types[name] for name in existing_masks):
            raw_df = restore_raw_strings(self.table.read(base_version), existing_masks)
            widened_df = cast_columns(
                raw_df,
                {name: inferred_types[name] for name in existing_masks},
                existing_masks,
            )
            self.table.overwrite(widened_df, based_on=base_version)
            base_version = self.table.version()
        types = {**existing_types, **new_types, **inferred_types}
        audit_cols = {
            FILE_NAME: file_name(FILE_PATH),
            LOAD_TIME: F.lit(entry["load_time"]),
        }
        batch_df = cast_columns(
            files.texts(list(types)), types, inferred_types
        ).withColumns(audit_cols)
        markers = {"batch": entry["batch"], "fitting_types": json.dumps(masks)}
        return self.table.append(batch_df, markers, based_on=base_version)


def inferred_columns(version: TableVersion) -> dict[str, int | None]:
    """Map each bronze column whose type may still widen to its bitmask of compatible types."""
    return json.loads(version.marks.get("fitting_types", "{}"))


def _last_batch(version: TableVersion) -> int:
    return version.marks.get("batch", 0)


def load_bronze(
    lake: Lake,
    specs: Sequence[TableSpec],
    environment: str,
    load_time: str | None = None,
    types: Mapping[str, str] | None = None,
    *,
    folder: str | None = None,
    run_id: str | None = None,
) -> dict[str, LoadResult]:
    """Load new files for every table that has a bronze target.

    Each table loads files named ``<table name>.csv`` found recursively under ``folder``, which
    defaults to the lake's raw folder. Pass a subfolder of recent files to avoid listing the full
    history. ``load_time`` defaults to now. ``types`` declares the types of new columns.
    """
    log = RunLog(lake, "raw_to_bronze", environment, run_id)
    folder = folder or lake.raw_folder
    with log.stage("list_files", folder=folder):
        listing_df = list_files(lake.spark, folder)
    results: dict[str, LoadResult] = {}

    def load_target(target: str) -> None:
        for spec in specs:
            if spec.has_bronze and spec.bronze_name.lower() == target:
                with log.stage(f"loading_{spec.name}", table=spec.name):
                    result = BronzeLoader(lake, spec, types).load(listing_df, load_time)
                results[spec.name] = result
                info = {
                    "table": spec.name,
                    "bronze_table": spec.bronze_name,
                    "files": result.files,
                }
                log.log_run(SUCCESS, result.rows, info)

    targets = {spec.bronze_name.lower() for spec in specs if spec.has_bronze}
    run_concurrently(lake.spark, [partial(load_target, target) for target in targets])
    return results
