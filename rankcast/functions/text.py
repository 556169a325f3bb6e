"""String expressions for handling missing values and profiling formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in scraped tables and CSV exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(text: Column) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def text_shape(text: Column) -> Column:
    """Return a format mask: ``1:23.456`` becomes ``9:99.999`` and ``Ana Lima`` becomes ``a a``."""
    return F.regexp_replace(F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), r"\d", "9")
