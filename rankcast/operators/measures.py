"""Numeric parsing for cleaned tables, and features derived from qualifying results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.functions.numbers import lap_seconds, to_number
from rankcast.operators.joins import union_by_kind
from rankcast.schemas import RESULT_KEY

NUMBER_FIELDS = ("pos", "grid", "points")
LAP_FIELDS = ("q1", "q2", "q3")


def coerce_numbers(
    results: DataFrame, fields: Sequence[str] = NUMBER_FIELDS
) -> DataFrame:
    """Convert string fields to numbers; retirements and invalid values become null."""
    return results.withColumns({field: to_number(field) for field in fields})


def with_lap_seconds(quali: DataFrame, fields: Sequence[str] = LAP_FIELDS) -> DataFrame:
    """Add a ``<field>_s`` column with each lap time in seconds."""
    return quali.withColumns({f"{field}_s": lap_seconds(field) for field in fields})


def quali_features(
    quali: DataFrame, sentinel: float = racing.MISSING_TIME_SENTINEL
) -> DataFrame:
    """Build pre-race features: positions, grid penalty, lap times and gaps between sessions.

    Gaps are computed before missing times are filled with ``sentinel``, and default to 0.
    """
    return with_lap_seconds(coerce_numbers(quali, ("pos", "grid"))).selectExpr(
        "src_order",
        *RESULT_KEY,
        "team",
        "pos AS quali_pos",
        "grid AS start_pos",
        "grid - pos AS grid_penalty",
        *(f"coalesce({field}_s, {sentinel}D) AS {field}_s" for field in LAP_FIELDS),
        "coalesce(q1_s - q2_s, 0D) AS gap_12",
        "coalesce(q2_s - q3_s, 0D) AS gap_23",
    )


def unparsed_values(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each non-null string that fails to parse, by kind and field."""
    combined = union_by_kind(results)
    fields = [
        field for field in (*NUMBER_FIELDS, *LAP_FIELDS) if field in combined.columns
    ]
    is_lap_time = F.col("field").isin(*LAP_FIELDS)
    parsed_value = F.when(is_lap_time, lap_seconds("raw_text")).otherwise(
        to_number("raw_text")
    )
    return (
        combined.unpivot(["kind", "src_order"], fields, "field", "raw_text")
        .filter(F.isnotnull("raw_text") & parsed_value.isNull())
        .groupBy("kind", "field", "raw_text")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(src_order) AS first_src_order"))
    )
