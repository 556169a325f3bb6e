"""Parse numbers and lap times from strings. Invalid values become null and never fail a job.

These functions take column names rather than Column objects.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 25F, 3d, NaN and Infinity.
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Limit the digit count so that a lap time cannot overflow to infinity.
_INTEGER = r"\s*+[+-]?(?>0*\d{1,300})\s*+"
_LAP_TIME = rf"\A{_INTEGER}(?:[:.]{_INTEGER}){{1,2}}\z"
# Fast path: nearly all times look like 1:23.456, which parses three times as fast by position.
_USUAL_LAP_TIME = r"\A\d:\d\d\.\d\d\d\z"


def is_finite(number: str) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.expr(_is_finite_sql(number))


def to_number(text: str) -> Column:
    """Parse a finite ASCII decimal as a double; ``Ret``, footnoted numbers etc. become null."""
    return F.expr(_parse_number_sql(text))


def to_season(text: str) -> Column:
    """Parse a whole number such as ``2014`` or ``2014.0`` as an integer; otherwise return null."""
    number = _parse_number_sql(text)
    return F.expr(f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS int) END")


def lap_seconds(text: str) -> Column:
    """Convert ``[minutes:]seconds.milliseconds`` to seconds; ``:`` and ``.`` are interchangeable.

    The last part is always read as milliseconds, so ``1:23.4`` is 83.004 and ``1:23`` is 1.023.
    """
    fast_path = (
        f"int(substr({text}, {start}, {size}))"
        for start, size in ((1, 1), (3, 2), (6, 3))
    )
    # Prepend a zero as the default for missing minutes.
    padded = f"concat('0.', replace({text}, ':', '.'))"
    suffixes = (f"substring_index({padded}, '.', -{n_parts})" for n_parts in (3, 2, 1))
    fallback = (f"double(substring_index({suffix}, '.', 1))" for suffix in suffixes)
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_USUAL_LAP_TIME}' THEN {_total_seconds_sql(*fast_path)}
                 WHEN {text} RLIKE r'{_LAP_TIME}' THEN {_total_seconds_sql(*fallback)} END"""
    )


def round_half_even(number: str) -> Column:
    """Round half to even, so 1.5 and 2.5 both become 2. Adding zero converts -0.0 to 0.0."""
    return F.expr(f"rint({number}) + 0D")


def mean_ignoring_nulls(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    return F.expr(f"try_divide({total}, {count})")


def _is_finite_sql(number: str) -> str:
    # Spark sorts NaN above infinity.
    return f"abs({number}) < double('Infinity')"


def _parse_number_sql(text: str) -> str:
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_NUMBER}', if({_is_finite_sql(number)}, {number}, NULL), NULL)"


def _total_seconds_sql(minutes: str, seconds: str, millis: str) -> str:
    return f"{minutes} * 60 + {seconds} + {millis} / 1000"
