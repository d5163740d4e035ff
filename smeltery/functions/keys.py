"""Validate, profile and repair business keys."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from smeltery.functions.columns import (
    Sql,
    all_of,
    sql_literal,
    concat_matching_names,
    quoted,
)

# Maps column names to regular expressions. Columns without a pattern are not validated.
KeyFormats = Mapping[str, str | None]

WHITESPACE = " \t\r\n"


def is_full_match(value: Sql, pattern: str) -> Sql:
    """Build a predicate that checks the entire value against the pattern. Nulls never match.

    ``\\z`` is needed even for a pattern ending in ``$``, which allows a trailing newline.
    """
    anchored_pattern = sql_literal(rf"\A(?:{pattern})\z")
    return f"({value} IS NOT NULL AND CAST({value} AS string) RLIKE {anchored_pattern})"


def get_key_patterns(formats: KeyFormats) -> dict[str, str]:
    """Return the patterns by column name, omitting columns that have none."""
    return {name: pattern for name, pattern in formats.items() if pattern is not None}


def build_key_checks(formats: KeyFormats) -> dict[str, Sql]:
    """Build a validation predicate for each column that has a pattern."""
    return {
        name: is_full_match(quoted(name), pattern)
        for name, pattern in get_key_patterns(formats).items()
    }


def keys_are_valid(formats: KeyFormats) -> Sql:
    """Build a predicate that checks all keys in a row. It is never null, so is safe to negate."""
    return all_of(build_key_checks(formats).values())


def failed_columns(formats: KeyFormats) -> Sql:
    """Return the comma-separated names of the key columns that fail validation in a row."""
    return concat_matching_names(
        {name: f"NOT {check}" for name, check in build_key_checks(formats).items()}
    )


def key_shape(key: Sql) -> Sql:
    """Mask a key by character class: 9 (digit), A (upper), a (lower), _ (whitespace), ? (other)."""
    char_classes = {
        digits: "9",
        ascii_uppercase: "A",
        ascii_lowercase: "a",
        WHITESPACE: "_",
    }
    known_chars = "".join(char_classes)
    symbols = "".join(symbol * len(chars) for chars, symbol in char_classes.items())
    sanitized = f"regexp_replace({key}, {sql_literal(f'[^{known_chars}]')}, '?')"
    return f"translate({sanitized}, {sql_literal(known_chars)}, '{symbols}')"


def repair_key(key: Sql) -> Sql:
    """Fix common typos: trim whitespace, convert to uppercase and replace the letter O with 0."""
    from_chars = ascii_lowercase + "O"
    to_chars = (ascii_uppercase + "O").replace("O", "0")
    return f"translate(btrim({key}, {sql_literal(WHITESPACE)}), '{from_chars}', '{to_chars}')"
