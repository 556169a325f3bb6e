"""DuckDB expressions for parsing string values, shared by the other SQL modules."""

from rankcast.functions.text import MISSING_TOKENS

_SPACE = r"[ \t\n\r\f\v]*"
_INTEGER = rf"{_SPACE}[+-]?[0-9]+{_SPACE}"


def null_if_missing(column: str) -> str:
    """Return SQL that replaces missing-value tokens in ``column`` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"CASE WHEN {column} NOT IN ({tokens}) THEN {column} END"


def parse_number(column: str) -> str:
    """Return SQL that parses ``column`` as a finite number, or null if invalid."""
    pattern = rf"{_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}"
    value = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_lap_seconds(column: str) -> str:
    """Return SQL that converts the lap time in ``column`` to seconds, or null if invalid."""
    parts = f"regexp_split_to_array({column}, '[:.]')"
    first, second, third = (
        f"try_cast({parts}[{index}] AS DOUBLE)" for index in (1, 2, 3)
    )
    return f"""CASE
        WHEN regexp_full_match({column}, '{_INTEGER}[:.]{_INTEGER}') THEN {first} + {second} / 1000
        WHEN regexp_full_match({column}, '{_INTEGER}([:.]{_INTEGER}){{2}}')
            THEN 60 * {first} + {second} + {third} / 1000 END"""
