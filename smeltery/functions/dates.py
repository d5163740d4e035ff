"""Parse date strings in mixed formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column

from smeltery.functions.columns import Sql, sql_literal

# Supported formats in order of precedence, so 01/02/2024 parses as 1 February.
DATE_FORMATS = (
    "dd/MM/yyyy",
    "MMMM/dd/yyyy",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MMMM dd, yyyy",
)

_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]+",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
}
_ISO_PARTS = ("yyyy", "MM", "dd")


def is_date_column(name: str) -> bool:
    """Return whether the name indicates a date column."""
    return "date" in name.lower()


def parse_date_with_format(text: Sql, date_format: str) -> Sql:
    """Parse the entire string as a date in the given format, returning null on failure.

    A format consists of ``yyyy``, ``MMMM``, ``MM``, ``dd`` and separators. Spark throws internally
    on a failed parse, which is far more expensive than parsing, so values are checked against a
    regex before they reach the parser.
    """
    tokens = [
        match.group() for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", date_format)
    ]
    if unsupported := [
        token for token in tokens if token.isalpha() and token not in _PART_PATTERNS
    ]:
        raise ValueError(
            f"Date format {date_format!r} has unsupported parts: {unsupported}"
        )
    pattern = "".join(_PART_PATTERNS.get(token) or re.escape(token) for token in tokens)
    anchored_pattern = sql_literal(rf"\A{pattern}\z")
    separator = sql_literal(
        next((token for token in tokens if token not in _PART_PATTERNS), "")
    )

    if "MMMM" in tokens:
        parse_expr = f"try_to_date({text}, {sql_literal(date_format)})"
    elif date_format == "-".join(_ISO_PARTS):
        parse_expr = f"try_cast({text} AS date)"
    else:
        spans = [(date_format.index(part) + 1, len(part)) for part in _ISO_PARTS]
        substrings = [f"substr({text}, {start}, {length})" for start, length in spans]
        parse_expr = f"try_cast(concat_ws('-', {', '.join(substrings)}) AS date)"
    return f"if(contains({text}, {separator}) AND {text} RLIKE {anchored_pattern}, {parse_expr}, NULL)"


def parse_date(text: Sql, formats: Sequence[str] = DATE_FORMATS) -> Sql:
    """Parse a date using the first of ``formats`` that succeeds, or return null if none does."""
    return (
        f"coalesce({', '.join(parse_date_with_format(text, fmt) for fmt in formats)})"
    )


def detect_date_format(text: Sql, formats: Sequence[str] = DATE_FORMATS) -> Sql:
    """Return the format :func:`parse_date` would use for the text, or null if none matches."""
    cases = [
        f"WHEN {parse_date_with_format(text, fmt)} IS NOT NULL THEN {sql_literal(fmt)}"
        for fmt in formats
    ]
    return f"CASE {' '.join(cases)} END"


def month_index(year: Column, month: Column) -> Column:
    """Return months since year 0, so differences and window ranges are in calendar months."""
    return year * 12 + month - 1
