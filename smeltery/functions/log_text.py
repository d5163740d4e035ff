"""Column functions for log text: long messages, tracebacks and details in Python literal syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of characters kept in a log column, and the suffix appended on truncation.
MAX_TEXT_LENGTH = 20_000
TRUNCATION_SUFFIX = "...<truncated>"

_FRAME_LINE = r'(?dm)^  File "([^"\n]*)", line ([0-9]+), in (.*)$'
_FRAME_PARTS = ("file", "line", "function")

_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_VALUE = rf"{_QUOTED}|-?(?:0|[1-9][0-9]*+)"
_ENTRY = rf"({_QUOTED})\s*+:\s*+({_VALUE})"
_DICTIONARY = rf"\A\s*+\{{\s*+(?:{_ENTRY}\s*+(?:,\s*+|(?=\}})))*+\}}\s*+\z"
# Fast path: a literal in this common form can be converted to JSON just by replacing its quotes.
_PLAIN_TEXT = r"""'[^'"\\\x00-\x1f]*+'"""
_PLAIN_ENTRY = rf"{_PLAIN_TEXT}: (?:{_PLAIN_TEXT}|0|-?[1-9][0-9]*+)"
_PLAIN_DICTIONARY = rf"\A\{{{_PLAIN_ENTRY}(?:, {_PLAIN_ENTRY})*+\}}\z"

_CODE_POINT = r"\\x\p{XDigit}{2}|\\u\p{XDigit}{4}|\\U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\'": "'", r"\"": '"', r"\\": "\\"}


def truncate(text: Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Truncate text longer than ``limit`` characters and append the truncation suffix."""
    truncated = F.concat(F.substring(text, 1, limit), F.lit(TRUNCATION_SUFFIX))
    return F.when(F.length(text) > limit, truncated).otherwise(text)


def last_frame_line(traceback: Column) -> Column:
    """Extract the innermost frame line from a Python traceback, or null if there is none."""
    return F.try_element_at(
        F.regexp_extract_all(traceback, F.lit(_FRAME_LINE), 0), F.lit(-1)
    )


def parse_frame_line(frame_line: Column) -> dict[str, Column]:
    """Parse a traceback frame line into ``file``, ``line`` and ``function`` columns."""
    return {
        name: F.regexp_extract(frame_line, _FRAME_LINE, group)
        for group, name in enumerate(_FRAME_PARTS, start=1)
    }


def signature(message: Column) -> Column:
    """Return the first line of an error message, with quoted names and numbers masked."""
    first_line = F.substring_index(F.coalesce(message, F.lit("")), "\n", 1)
    return F.regexp_replace(
        F.regexp_replace(first_line, "'[^']*'", "<s>"), "[0-9]+", "<n>"
    )


def literal_to_json(literal: Column) -> Column:
    """Convert a flat Python dict literal of strings and integers to JSON; null for other input."""
    keys, values = (
        F.regexp_extract_all(literal, F.lit(_ENTRY), group) for group in (1, 2)
    )
    entries = F.transform(
        F.zip_with(keys, values, lambda key, value: F.array(key, value)),
        lambda entry: F.array_join(F.transform(entry, _token_to_json), ": "),
    )
    rebuilt = F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    requoted = F.replace(literal, F.lit("'"), F.lit('"'))
    return F.when(literal.rlike(_PLAIN_DICTIONARY), requoted).when(
        literal.rlike(_DICTIONARY), rebuilt
    )


def _token_to_json(token: Column) -> Column:
    unquoted = F.substring(token, 2, F.length(token) - 2)
    pieces = F.regexp_extract_all(unquoted, F.lit(rf"[^\\]+|{_CODE_POINT}|\\."), 0)
    unescaped = F.array_join(F.transform(pieces, _unescape), "")
    json_string = F.btrim(F.to_json(F.array(unescaped)), F.lit("[]"))
    return F.when(token.rlike("\\A['\"]"), json_string).otherwise(token)


def _unescape(piece: Column) -> Column:
    code_point = F.unhex(F.lpad(F.substring(piece, 3, 8), 8, "0"))
    decoded = F.when(piece.rlike(_CODE_POINT), F.decode(code_point, "UTF-32"))
    for escape, character in _ESCAPES.items():
        decoded = decoded.when(piece == escape, character)
    return decoded.otherwise(piece)


def json_text(details: Column, key: str) -> Column:
    """Extract ``key`` from a JSON object, or null if its value is not a string."""
    return _json_value(details, key, "STRING")


def json_integer(details: Column, key: str) -> Column:
    """Extract ``key`` from a JSON object, or null if its value is not a 64-bit integer."""
    return _json_value(details, key, "BIGINT")


def _json_value(details: Column, key: str, data_type: str) -> Column:
    """Extract a value via a variant, as Spark's other JSON functions conflate ``5`` and ``"5"``."""
    value = F.try_variant_get(F.try_parse_json(details), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))
