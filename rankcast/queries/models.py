"""Queries that train models on the clean tables and score baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.models import baselines, chances, effects, experiments
from rankcast.models.forecaster import Forecaster
from rankcast.models.search import QUICK_SEARCH
from rankcast.operators.features import IS_LABELLED, Features
from rankcast.operators.splits import split_holdout
from rankcast.plans import forecast
from rankcast.queries import inputs
from rankcast.sources.workspace import scratch_path


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the recent-form and starting-grid baselines per season."""
    return baselines.baseline_scores(_load_form_and_grid(spark, data_dir))


def blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five weighted blends of grid and form on expanding-window folds and flag the best."""
    return baselines.blend_scores(_load_form_and_grid(spark, data_dir))


def tune_model_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four small boosted-tree configurations on five expanding-window folds over all seasons.

    The ``tune`` command accepts any search space; by default it tries fifty from the full space.
    """
    features = inputs.features(spark, data_dir)
    output_dir = scratch_path(spark, "tune")
    return forecast.tune(features, features.labelled, QUICK_SEARCH, output_dir).scores


def forecast_backtest_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts and six metrics after a quick search and training on earlier seasons.

    The ``backtest`` command does the same with any hyperparameter search space.
    """
    features = inputs.features(spark, data_dir)
    return forecast.backtest(features, QUICK_SEARCH, scratch_path(spark, "backtest"))


def finish_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout row's win, podium and top-ten probabilities, and its actual rank."""
    return chances.finish_probabilities(inputs.features(spark, data_dir))


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout season after training on earlier seasons with default hyperparameters."""
    return experiments.holdout_forecasts(inputs.features(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each season after the first with a model trained on the preceding seasons."""
    features = inputs.features(spark, data_dir)
    return forecast.backtest_every_season(features, scratch_path(spark, "backtest"))


def score_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all results, save and reload it, then forecast upcoming races."""
    features = inputs.features(spark, data_dir)
    output_dir = scratch_path(spark, "upcoming")
    Forecaster.fit(features, features.labelled).save(f"{output_dir}/model")
    return forecast.forecast_upcoming(
        Forecaster.load(spark, f"{output_dir}/model"),
        **inputs.results(spark, data_dir),
        panel=features.panel,
        path=f"{output_dir}/forecasts",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a model fitted on the training seasons."""
    features = inputs.features(spark, data_dir)
    train_df, _ = split_holdout(features.labelled)
    return Forecaster.fit(features, train_df).importances()


def form_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts with and without form features to measure their contribution."""
    return experiments.form_ablation(inputs.features(spark, data_dir))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error by number of trees, without using the holdout season."""
    return experiments.boosting_curve(inputs.features(spark, data_dir))


def entrant_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entrant and team effects on finishing position, each controlling for the other."""
    return effects.entrant_team_effects(
        inputs.panel(spark, data_dir).filter(IS_LABELLED)
    )


def _load_form_and_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return Features.build(inputs.form_inputs(spark, data_dir, "start_pos")).labelled
