"""Experiments that evaluate a single hyperparameter configuration on held-out seasons."""

from itertools import accumulate

from pyspark.sql import DataFrame

from rankcast.models.baselines import LabelSummary
from rankcast.models.forecaster import Forecaster, TrainingSpec
from rankcast.models.settings import DEFAULT_HYPERPARAMETERS, SEED, Setting
from rankcast.operators.features import (
    LABEL,
    NUMERIC_FEATURES,
    QUALI_FEATURES,
    Features,
)
from rankcast.operators.forecast_errors import with_rounded_prediction
from rankcast.operators.joins import stack
from rankcast.operators.splits import Folds, split_holdout, holdout_fold, season_folds
from rankcast.racing import HOLDOUT_SEASON
from rankcast.schemas import PAIR_KEY, RESULT_KEY
from rankcast.session import run_concurrently
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize

# Key and label columns returned with every forecast.
RESULT_COLUMNS = (*PAIR_KEY, *RESULT_KEY, LABEL)


def holdout_forecasts(
    features: Features,
    season: int = HOLDOUT_SEASON,
    setting: Setting = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Forecast ``season`` with a model trained on all earlier seasons."""
    train_df, test_df = split_holdout(features.labelled, season)
    scored_df = Forecaster.fit(features, train_df, setting).predict(test_df)
    return with_rounded_prediction(scored_df.select(*RESULT_COLUMNS, "predicted"))


def walk_forward(
    features: Features, setting: Setting = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Forecast each season after the first with a model trained on all earlier seasons.

    ``n_train`` and ``train_mean`` are the row count and mean label of that model's training set.
    """
    folds = season_folds(features.labelled)
    label_sums = sorted(folds.rows.groupBy("valid_fold").sum(LABEL).collect())
    train_stats = [
        (fold, folds.n_train(fold), total / folds.n_train(fold))
        for fold, total in enumerate(accumulate(total for _, total in label_sums))
    ]
    stats_df = create_local_df(
        folds.rows.sparkSession,
        train_stats,
        "fold int, n_train bigint, train_mean double",
    )
    scored_df = fold_forecasts(features, folds, setting).join(stats_df, "fold")
    return scored_df.select(*RESULT_COLUMNS, "n_train", "train_mean", "predicted")


def fold_forecasts(
    features: Features, folds: Folds, setting: Setting, seed: int = SEED
) -> DataFrame:
    """Return validation predictions by ``fold``, fitting one model on each full training set."""

    def predict_fold(model: Forecaster, spec: TrainingSpec) -> DataFrame:
        scored_df = model.predict(folds.valid(spec.fold))
        return materialize(
            scored_df.selectExpr(*RESULT_COLUMNS, "valid_fold AS fold", "predicted")
        )

    if not any(folds.stretches[1:]):
        return folds.rows.limit(0).selectExpr(
            *RESULT_COLUMNS, "valid_fold AS fold", "0D AS predicted"
        )
    features = features.fitted()
    specs = [TrainingSpec(fold) for fold in range(folds.n_folds)]
    return stack(
        Forecaster.fit_each(features, folds.rows, specs, [setting], seed, predict_fold)
    )


def form_ablation(
    features: Features,
    season: int = HOLDOUT_SEASON,
    setting: Setting = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Forecast ``season`` with and without the form features, adding both RMSEs to every row."""
    split = holdout_fold(features.fitted().labelled, season)
    specs = TrainingSpec(numeric=NUMERIC_FEATURES), TrainingSpec(numeric=QUALI_FEATURES)
    full_model, ablated_model = Forecaster.fit_each(
        features, split.rows, specs, [setting]
    )
    predictions_df = ablated_model.predict(
        full_model.predict(split.valid(0), "predicted_with"), "predicted_without"
    )
    scored_df = materialize(
        predictions_df.select(*RESULT_COLUMNS, "predicted_with", "predicted_without")
    )
    rmse_cols = {
        f"rmse_{variant}": scored_df.selectExpr(
            f"sqrt(avg(pow({LABEL} - predicted_{variant}, 2)))"
        ).scalar()
        for variant in ("with", "without")
    }
    return scored_df.withColumns(rmse_cols)


def boosting_curve(
    features: Features,
    season: int = HOLDOUT_SEASON - 1,
    setting: Setting = DEFAULT_HYPERPARAMETERS,
    step: int = 10,
) -> DataFrame:
    """Return one model's train and validation RMSE every ``step`` trees, holding out ``season``."""
    train_df, valid_df = split_holdout(features.labelled, season)
    spark = train_df.sparkSession
    train_stats, valid_stats = run_concurrently(
        spark, LabelSummary.of, (train_df, valid_df)
    )
    train_errors = valid_errors = [None] * setting.n_trees
    if train_stats.n_rows:
        model = Forecaster.fit(features, train_df, setting)
        train_errors = model.rmse_by_size(train_df)
        if valid_stats.n_rows:
            valid_errors = model.rmse_by_size(valid_df)
    summary = (
        train_stats.n_rows,
        valid_stats.n_rows,
        valid_stats.rmse_of(train_stats.mean),
    )
    return create_local_df(
        spark,
        [
            (n_trees, *summary, train_errors[n_trees - 1], valid_errors[n_trees - 1])
            for n_trees in range(step, setting.n_trees + 1, step)
        ],
        "n_trees int, n_train bigint, n_valid bigint, "
        "baseline_rmse double, train_rmse double, valid_rmse double",
    )
