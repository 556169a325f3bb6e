"""Queries that evaluate stored forecasts, using only rows with finite actual and predicted values."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import forecast_errors, ranking
from rankcast.schemas import RACE_KEY, RESULT_KEY
from rankcast.sources.tables import read_table

_FORECASTER_KEY = ("forecaster",)
_FORECASTER_SEASON_KEY = ("forecaster", "season")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared per forecaster and season."""
    return forecast_errors.regression_metrics(
        _load_scored_forecasts(spark, data_dir), _FORECASTER_SEASON_KEY
    )


def event_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's actual and predicted rank in its race, and its rounded prediction."""
    ranked_df = forecast_errors.with_rounded_prediction(
        _load_ranked_forecasts(spark, data_dir)
    )
    return ranked_df.drop("finish_pos", "predicted")


def event_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted top five per forecaster and race."""
    return ranking.top_k_rows(_load_ranked_forecasts(spark, data_dir)).select(
        "side",
        "forecast_id",
        "place",
        "forecaster",
        *RESULT_KEY,
        "finish_pos",
        "predicted",
    )


def event_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner hit flag and the podium and top-ten hit counts per forecaster and race."""
    return ranking.race_hits(
        _load_ranked_forecasts(spark, data_dir), _FORECASTER_KEY
    ).selectExpr(
        "forecaster",
        *RACE_KEY,
        "n_rows",
        "actual_winner",
        "predicted_winner",
        "winner_hits = 1 AS winner_hit",
        "podium_hits",
        "top10_hits",
    )


def ranking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winner, podium and top-ten accuracy per forecaster and season."""
    hits_df = ranking.race_hits(
        _load_ranked_forecasts(spark, data_dir), _FORECASTER_KEY
    )
    return ranking.ranking_accuracy(hits_df, _FORECASTER_SEASON_KEY)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual finishing positions per forecaster and rounded prediction."""
    return forecast_errors.calibration(
        _load_scored_forecasts(spark, data_dir), _FORECASTER_KEY
    )


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of forecasters on the results that both predicted."""
    return forecast_errors.compare_forecasters(_load_scored_forecasts(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile error per forecaster."""
    return forecast_errors.error_quantiles(
        _load_scored_forecasts(spark, data_dir), _FORECASTER_KEY
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_errors.filter_scorable(
        read_table(spark, data_dir, "past_forecasts")
    )


def _load_ranked_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.with_ranks(
        _load_scored_forecasts(spark, data_dir), _FORECASTER_KEY, ["forecast_id"]
    )
