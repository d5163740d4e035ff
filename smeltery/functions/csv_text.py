"""SQL expressions for parsing CSV lines and inferring column types."""

from __future__ import annotations

from smeltery.functions.columns import Sql, sql_literal

# Commas delimit fields except inside double quotes. An unclosed quote extends to the end of line.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?)*+)'

_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Regex for the values of each type, ordered from narrowest to widest type.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "boolean": "(?i:true|false)",
    "date": _DATE,
    "timestamp": _DATE + "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(TYPE_PATTERNS)}
_WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "date": ("timestamp",),
}


def is_blank(line: Sql) -> Sql:
    """Return whether the line is empty or contains only spaces."""
    return f"(ltrim({line}) = '')"


def split_fields(line: Sql) -> Sql:
    """Split a line into an array of fields, preserving quotes and whitespace."""
    quote_aware_split = (
        f"regexp_extract_all(',' || {line}, {sql_literal(_FIELD_AFTER_COMMA)}, 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def field_count(line: Sql) -> Sql:
    """Count the fields :func:`split_fields` would return, without splitting the line."""
    stripped = (
        f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*"?', ''), {line})"""
    )
    return (
        f"(octet_length({stripped}) - octet_length(replace({stripped}, ',', '')) + 1)"
    )


def unquote(field: Sql) -> Sql:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND {field} LIKE '"%"', {inner}, {field})"""


def parse_header(header: Sql) -> Sql:
    """Parse a header line into an array of lowercase column names."""
    return f"transform({split_fields(header)}, name -> lower({unquote('name')}))"


def try_cast_text(text: Sql, data_type: str) -> Sql:
    """Cast text to ``data_type``, returning null if it is empty or invalid for that type."""
    pattern = TYPE_PATTERNS.get(data_type)
    format_check = (
        "!= ''" if pattern is None else "RLIKE " + sql_literal(rf"\A(?:{pattern})\z")
    )
    return f"if({text} {format_check}, try_cast({text} AS {data_type}), NULL)"


def fitting_types(text: Sql) -> Sql:
    """Return a bitmask of compatible types (null if null or empty). Aggregate with ``bit_and``."""
    combined_pattern = sql_literal(
        rf"\A(?:{'|'.join(dict.fromkeys(TYPE_PATTERNS.values()))})\z"
    )
    cases = [
        f"WHEN {text} IS NULL OR {text} = '' THEN NULL",
        f"WHEN NOT {text} RLIKE {combined_pattern} THEN 0",
    ]
    for name in TYPE_PATTERNS:
        mask = sum(
            _TYPE_BITS[compatible_type]
            for compatible_type in (name, *_WIDER_TYPES.get(name, ()))
        )
        cases.append(f"WHEN {try_cast_text(text, name)} IS NOT NULL THEN {mask}")
    return f"CASE {' '.join(cases)} ELSE 0 END"


def narrowest_type(mask: Sql) -> Sql:
    """Return the narrowest type name in a :func:`fitting_types` mask, defaulting to ``string``."""
    cases = [
        f"WHEN ({mask} & {bit}) != 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 'string' END"


def narrowest_type_from_mask(mask: int | None) -> str:
    """Driver-side equivalent of :func:`narrowest_type` for an already computed mask."""
    return next(
        (name for name, bit in _TYPE_BITS.items() if (mask or 0) & bit), "string"
    )


def intersect_type_masks(left: int | None, right: int | None) -> int | None:
    """Intersect two type masks. None represents a column with no values and is ignored."""
    return right if left is None else left if right is None else left & right
