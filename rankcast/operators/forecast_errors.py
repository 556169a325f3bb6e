"""Error metrics comparing predictions (``predicted``) with actual results (``finish_pos``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.numbers import is_finite, round_half_even
from rankcast.operators.medians import SKETCH_ACCURACY
from rankcast.schemas import RESULT_KEY

ERROR_METRICS = ("mae", "rmse", "r2")
# Two forecasters tie when their errors differ by no more than this.
TIE_TOLERANCE = 1e-9

_ABS_ERROR = "abs(finish_pos - predicted)"
# Summary statistics used to compute the metrics. They can be merged across batches.
MOMENTS = {
    "n_rows": "count(*)",
    "absolute_error": f"sum({_ABS_ERROR})",
    "squared_error": f"sum({_ABS_ERROR} * {_ABS_ERROR})",
    "mean_finish": "avg(finish_pos)",
    "squared_deviation": "var_pop(finish_pos) * count(*)",
    "best_finish": "min(finish_pos)",
    "worst_finish": "max(finish_pos)",
}


def filter_scorable(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose predicted and actual values are both finite."""
    return forecasts.filter(is_finite("finish_pos") & is_finite("predicted"))


def with_rounded_prediction(scored: DataFrame) -> DataFrame:
    """Add ``predicted_round``, the prediction rounded half-even to a whole position."""
    return scored.withColumn("predicted_round", round_half_even("predicted"))


def error_moments(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``MOMENTS`` aggregates for each group."""
    return scored.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in MOMENTS.items())
    )


def metrics_from_moments() -> list[Column]:
    """Return expressions that compute MAE, RMSE and R-squared from a group's moments.

    R-squared is one minus the fraction of unexplained variance, so it can be negative, unlike
    Spark's ``regr_r2``, which is a squared correlation. If the actual value is constant, a perfect
    forecast scores 1 and any other scores 0. R-squared is null for a single row.
    """
    r2 = """CASE WHEN n_rows < 2 THEN NULL
                 WHEN best_finish = worst_finish THEN double(absolute_error = 0)
                 ELSE 1 - try_divide(squared_error, squared_deviation) END AS r2"""
    mae = "absolute_error / n_rows AS mae"
    rmse = "sqrt(squared_error / n_rows) AS rmse"
    return [F.expr(mae), F.expr(rmse), F.expr(r2)]


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and the ``ERROR_METRICS`` for each group."""
    return error_moments(scored, by).select(*by, "n_rows", *metrics_from_moments())


def calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize actual finishing positions for each rounded prediction."""
    return (
        with_rounded_prediction(scored)
        .groupBy(*by, "predicted_round")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(finish_pos) AS mean_finish"),
            F.expr(f"avg({_ABS_ERROR}) AS mae"),
            F.expr("count_if(finish_pos = predicted_round) AS n_exact"),
        )
    )


def error_quantiles(
    scored: DataFrame, by: Sequence[str] = (), percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the absolute error, using one sketch per group."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stack_args = ", ".join(f"{p}, estimates[{i}]" for i, p in enumerate(percentiles))
    quantiles = scored.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"percentile_approx({_ABS_ERROR}, array({fractions_sql}), {SKETCH_ACCURACY}) AS estimates"
        ),
    )
    stack_expr = (
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, error_estimate)"
    )
    return quantiles.selectExpr("*", stack_expr).select(
        *by, "percentile", "n_rows", "error_estimate"
    )


def compare_forecasters(scored: DataFrame) -> DataFrame:
    """Compare MAE and win counts for each pair of forecasters on the results both predicted.

    Forecasts are deduplicated to the latest per result and forecaster before the self-join, so
    resubmissions do not cause join fan-out.
    """
    latest_errors = (
        scored.dropna(subset=list(RESULT_KEY))
        .groupBy(*RESULT_KEY, "forecaster")
        .agg(F.expr(f"max_by({_ABS_ERROR}, forecast_id) AS error"))
    )
    left, right = (
        latest_errors.toDF(*RESULT_KEY, f"forecaster_{side}", f"error_{side}")
        for side in "ab"
    )
    return (
        left.join(right, list(RESULT_KEY))
        .filter("forecaster_a < forecaster_b")
        .groupBy("forecaster_a", "forecaster_b")
        .agg(
            F.expr("count(*) AS n_shared"),
            F.expr("avg(error_a) AS mae_a"),
            F.expr("avg(error_b) AS mae_b"),
            F.expr(f"count_if(error_b - error_a > {TIE_TOLERANCE}) AS wins_a"),
            F.expr(f"count_if(error_a - error_b > {TIE_TOLERANCE}) AS wins_b"),
        )
    )
