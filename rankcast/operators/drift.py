"""Feature drift of each season relative to all earlier seasons."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.operators.features import NUMERIC_FEATURES
from rankcast.operators.ordered import with_running_total
from rankcast.racing import MISSING_TIME_SENTINEL
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize

# Values are rounded to this many decimal places before comparison.
DECIMALS = 6

_COMPARISON_COLUMNS = ["season", "feature", "n_rows", "n_before"]


def feature_drift(labelled_df: DataFrame) -> DataFrame:
    """Compute a ``distance`` in [0, 1] and missing rates per feature and season after the first.

    Numeric features use the exact Kolmogorov-Smirnov distance, with nulls replaced by the sentinel.
    The team feature uses the total variation distance, with null as its own category.
    """
    df = labelled_df.filter("season IS NOT NULL")
    season_sizes = dict(sorted(df.groupBy("season").count().collect()))
    sample_sizes = list(
        zip(
            season_sizes,
            season_sizes.values(),
            accumulate([0, *season_sizes.values()]),
            strict=False,
        )
    )[1:]
    sample_sizes = create_local_df(
        df.sparkSession, sample_sizes, "season int, n_rows bigint, n_before bigint"
    )
    stack_args = ", ".join(
        f"'{name}', round(coalesce({name}, {MISSING_TIME_SENTINEL}D), {DECIMALS}), NULL"
        for name in NUMERIC_FEATURES
    )
    unpivot_expr = (
        f"stack({len(NUMERIC_FEATURES) + 1}, {stack_args}, 'team', NULL, team)"
    )
    target_seasons = f"filter(from_json('{list(season_sizes)}', 'array<int>'), season -> season >= origin)"
    # Compare proportions as integers over a common denominator so that the sums are exact.
    excess_expr = (
        "cast(here AS decimal(14)) * n_before - cast(before AS decimal(14)) * n_rows"
    )
    counts_df = materialize(
        df.selectExpr("season AS origin", f"{unpivot_expr} AS (feature, number, name)")
        .groupBy("origin", "feature", "number", "name")
        .count()
        .selectExpr("*", f"explode({target_seasons}) AS season")
        .groupBy("season", "feature", "number", "name")
        .agg(
            F.expr("sum(if(origin = season, count, 0)) AS here"),
            F.expr("sum(if(origin < season, count, 0)) AS before"),
        )
        .join(sample_sizes, "season")
        .withColumn("excess", F.expr(excess_expr))
    )
    is_missing = (
        f"if(feature = 'team', name IS NULL, number = {MISSING_TIME_SENTINEL}D)"
    )
    distance_expr = (
        "if(feature = 'team', double(sum(abs(excess))) / 2, double(max(abs(lead))))"
    )
    return (
        with_running_total(
            counts_df, _COMPARISON_COLUMNS[:2], ["number", "name"], "excess", "lead"
        )
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(
            F.expr(f"{distance_expr} / n_rows / n_before AS distance"),
            F.expr(f"sum(if({is_missing}, here, 0)) / n_rows AS missing_share"),
            F.expr(f"sum(if({is_missing}, before, 0)) / n_before AS missing_before"),
        )
    )
