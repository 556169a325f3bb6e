"""Column expressions for flattening multi-level headers and identifying tables by their headers."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SINGLE_QUOTED_BODY = r"(?:[^'\\]++|\\.)*+"
_DOUBLE_QUOTED_BODY = r'(?:[^"\\]++|\\.)*+'
_LEVEL = rf"""\s*+(?:'{_SINGLE_QUOTED_BODY}'|"{_DOUBLE_QUOTED_BODY}")\s*+"""
_CAPTURED_LEVEL = (
    rf"""\s*+(?:'({_SINGLE_QUOTED_BODY})'|"({_DOUBLE_QUOTED_BODY})")\s*+"""
)
_EMPTY_LEVEL = r"""\s*+(?:''|"")\s*+"""
# Only one of the four capture groups participates in a match: the one holding the column name.
_TUPLE = rf"(?s)\A *+\((?:{_CAPTURED_LEVEL},{_EMPTY_LEVEL}|{_LEVEL},{_CAPTURED_LEVEL})(?:,{_LEVEL})*+,?\s*+\) *+\z"

_CODE_POINT = (
    r"\\(?:x\p{XDigit}{2}|(?:u|U0000)(?![dD][89a-fA-F])\p{XDigit}{4}"
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4})"
)
_ESCAPE = r"""\\[nrt'"\\]"""


@dataclass(frozen=True)
class TableSignature:
    """Required headers that identify a table type. String comparisons are exact."""

    one_of_each: tuple[tuple[str, ...], ...]
    one_starting: tuple[str, ...] = ()

    def matches(self, headers: Column) -> Column:
        """Check whether an array of headers satisfies every condition of this signature."""
        conditions = [
            F.arrays_overlap(headers, F.lit(list(names))) for names in self.one_of_each
        ]
        if self.one_starting:
            conditions.append(F.exists(headers, self._has_prefix))
        return reduce(operator.and_, conditions)

    def _has_prefix(self, header: Column) -> Column:
        return reduce(operator.or_, map(header.startswith, self.one_starting))


def path_name(path: Column) -> Column:
    """Return the column name: the second header level, or the first if that is missing or empty."""
    empty = F.lit("")
    return F.coalesce(F.nullif(F.get(path, 1), empty), F.get(path, 0), empty)


def flatten_header(header: Column) -> Column:
    """The same choice for levels written as tuple text: ``('Tempos', 'Q1')`` gives ``Q1``.

    Any other header, one-part and broken tuples included, is its own name.
    """
    name = F.regexp_replace(header, _TUPLE, "$1$2$3$4")
    return F.when(
        header.contains("\\") & header.rlike(_TUPLE), _unescape(name)
    ).otherwise(name)


def _unescape(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        code_point = F.unhex(F.lpad(F.substring(token, 3, 8), 8, "0"))
        return (
            F.when(token.rlike(_CODE_POINT), F.decode(code_point, "UTF-32"))
            .when(
                token.rlike(_ESCAPE),
                F.translate(F.substring(token, 2, 1), "nrt", "\n\r\t"),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf"{_CODE_POINT}|{_ESCAPE}|\\|[^\\]++"), 0
    )
    return F.array_join(F.transform(tokens, decode_token), "")
