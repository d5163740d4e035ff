"""Read multiple CSV files, resolving columns from each file's own header.

Spark's CSV reader maps fields by position, so it misaligns columns when headers differ. This module
reads the files once as text lines, splitting large files across tasks. It parses each file's header
and uses those column positions to extract fields from the data lines. Lines are not shuffled as
long as the position lookup (one short row per file) is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.entities import AUDIT_COLUMNS, FILE_PATH, TYPE_MASKS
from smeltery.functions import csv_text
from smeltery.functions.columns import sql_literal, quoted
from smeltery.operators.joins import join_dimension
from smeltery.sources.files import uri_to_file_path, scan_lines
from smeltery.sources.scratch import staged


@contextmanager
def open_csv_files(spark: SparkSession, locations: Sequence[str]) -> Iterator[CsvFiles]:
    """Read CSV files or directories and stage their lines for the duration of a ``with`` block."""
    non_blank_lines = scan_lines(spark, locations).where(
        f"NOT {csv_text.is_blank('line')}"
    )
    with staged(non_blank_lines) as lines, staged(_parse_headers(lines)) as headers:
        yield CsvFiles(headers, lines)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_place`` and column ``names``, using ``_c<index>`` if unnamed."""
    first_splits = lines.where("start = 0").groupBy("uri")
    headers = first_splits.agg(
        F.expr("min(place) AS header_place"), F.expr("min_by(line, place) header")
    )
    name_or_default = "(name, at) -> if(name = '', '_c' || at, name)"
    names_expr = f"transform({csv_text.parse_header('header')}, {name_or_default})"
    return headers.selectExpr("uri", "header_place", f"{names_expr} AS names")


@dataclass(frozen=True)
class CsvFiles:
    """The ``headers`` and non-blank ``lines`` of a set of CSV files, each with its file ``uri``."""

    headers: DataFrame
    lines: DataFrame

    def columns(self) -> list[str]:
        """Return the lowercase column names in header order."""
        names = self.headers.select(
            F.posexplode(F.array_distinct("names")).alias("at", "name")
        )
        avg_positions = names.groupBy("name").agg(F.avg("at").alias("at"))
        ordered = sorted(avg_positions.collect(), key=lambda row: (row.at, row.name))
        return [
            row.name for row in ordered if row.name not in (*AUDIT_COLUMNS, TYPE_MASKS)
        ]

    def fitting_types(self, names: Sequence[str]) -> dict[str, int | None]:
        """Return each column's bitmask of types compatible with all values, or None if empty."""
        masks = [f"bit_and({csv_text.fitting_types(quoted(name))})" for name in names]
        return (
            dict(zip(names, self.texts(names).selectExpr(*masks).first()))
            if names
            else {}
        )

    def infer_types(
        self, names: Sequence[str], declared: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return each column's declared type, falling back to the narrowest compatible type."""
        declared = declared or {}
        masks = self.fitting_types([name for name in names if name not in declared])
        return {
            name: declared.get(name) or csv_text.narrowest_type_from_mask(masks[name])
            for name in names
        }

    def read(
        self, types: Mapping[str, str], *, complete_only: bool = False
    ) -> DataFrame:
        """Cast the output of :meth:`texts` to ``types``. Empty or invalid values become null."""
        cast_exprs = [
            f"{csv_text.try_cast_text(quoted(name), dtype)} AS {quoted(name)}"
            for name, dtype in types.items()
        ]
        return self.texts(list(types), complete_only).selectExpr(*cast_exprs, FILE_PATH)

    def texts(self, names: Sequence[str], complete_only: bool = False) -> DataFrame:
        """Return one row per data line, with the given columns as strings plus ``ctrl_filepath``.

        Missing fields are null, extra fields are dropped, blank lines are skipped, and nothing is
        trimmed. With ``complete_only``, keep only lines that populate every column in their header.
        """
        positions = [
            f"int(array_position(names, {sql_literal(name)})) - 1" for name in names
        ]
        layouts = self.headers.selectExpr(
            "uri",
            "header_place",
            f"array({', '.join(positions)}) positions",
            "size(names) width",
        ).withColumn(FILE_PATH, uri_to_file_path(F.col("uri")))
        lines = join_dimension(self.lines, layouts, ["uri"], "inner").where(
            "place != header_place"
        )
        parsed = lines.selectExpr("*", f"{csv_text.split_fields('line')} AS fields")
        if complete_only:
            has_empty_field = F.arrays_overlap(
                F.slice("fields", 1, "width"), F.lit(["", '""'])
            )
            parsed = parsed.where(
                (F.array_size("fields") >= F.col("width")) & ~has_empty_field
            )
        field_exprs = [
            f"{csv_text.unquote(f'get(fields, positions[{index}])')} AS {quoted(name)}"
            for index, name in enumerate(names)
        ]
        return parsed.selectExpr(*field_exprs, FILE_PATH)
