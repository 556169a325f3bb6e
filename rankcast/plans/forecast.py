"""Modelling jobs: hyperparameter tuning, backtesting and forecasting upcoming races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.models.experiments import fold_forecasts, walk_forward
from rankcast.models.forecaster import Forecaster
from rankcast.models.search import Search, SearchResult
from rankcast.models.settings import DEFAULT_HYPERPARAMETERS, Setting
from rankcast.operators.features import LABEL, Features
from rankcast.operators.forecast_errors import ERROR_METRICS, with_rounded_prediction
from rankcast.operators.form import FORM_COLUMNS, current_form
from rankcast.operators.joins import join_null_safe
from rankcast.operators.measures import quali_features
from rankcast.operators.ordered import with_row_numbers
from rankcast.operators.ranking import RATE_COLUMNS, top_k_rows, scorecard, with_ranks
from rankcast.operators.splits import split_holdout, holdout_fold
from rankcast.operators.timeline import HAS_RACE_KEY
from rankcast.plans.reports import publish
from rankcast.racing import HOLDOUT_SEASON, TOP_PLACES
from rankcast.schemas import PAIR_KEY, RACE_KEY, RESULT_KEY
from rankcast.sources.csv_files import materialize_csv, write_csv
from rankcast.sources.workspace import materialize


def tune(
    features: Features, train: DataFrame, search: Search, folder: str
) -> SearchResult:
    """Tune hyperparameters on ``train``, and write ``search_scores`` and ``best_setting``."""
    result = search.run(features, train)
    write_csv(result.scores, f"{folder}/search_scores")
    best = result.scores.filter("is_best AND fold = 0")
    publish(
        best.select("candidate", *Setting._fields, "mean_r2"), folder, "best_setting"
    )
    return result


def backtest(
    features: Features, search: Search, folder: str, holdout: int = HOLDOUT_SEASON
) -> DataFrame:
    """Tune and fit on the seasons before ``holdout``, then forecast and evaluate that season.

    Writes the tuning reports, ``forecasts``, ``metrics`` (with row counts, hits and totals) and
    ``first_race`` (its actual and predicted top five) to ``folder``. Returns the forecasts with
    the six metrics added as constant columns.
    """
    split = holdout_fold(features.labelled, holdout)
    n_train, n_test = split.stretches
    train, _ = split_holdout(features.labelled, holdout)
    best_params = (
        tune(features, train, search, folder).best
        if n_test
        else DEFAULT_HYPERPARAMETERS
    )
    scored = fold_forecasts(features, split, best_params, search.seed).drop("fold")
    forecasts = materialize_csv(with_rounded_prediction(scored), f"{folder}/forecasts")

    metrics = scorecard(forecasts, tie_break=PAIR_KEY).withColumnRenamed(
        "n_rows", "n_test"
    )
    total_exprs = (f"{k} * n_events AS {name}_places" for name, k in TOP_PLACES.items())
    metrics = metrics.selectExpr(f"{n_train}L AS n_train", "*", *total_exprs)
    metrics_row = publish(metrics, folder, "metrics").first()
    publish(_first_race_top_k(forecasts), folder, "first_race")
    return forecasts.withColumns(
        {
            name: F.lit(metrics_row[name]).cast("double")
            for name in (*ERROR_METRICS, *RATE_COLUMNS)
        }
    )


def backtest_every_season(
    features: Features, folder: str, params: Setting = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Write and return walk-forward ``forecasts``, and report the ``season_metrics``."""
    forecasts = materialize_csv(walk_forward(features, params), f"{folder}/forecasts")
    publish(
        scorecard(forecasts, ["season"], PAIR_KEY).orderBy("season"),
        folder,
        "season_metrics",
    )
    return forecasts


def forecast_upcoming(
    model: Forecaster, quali: DataFrame, race: DataFrame, panel: DataFrame, path: str
) -> DataFrame:
    """Write and return forecasts for races that have qualifying results but no race results yet.

    ``panel`` is the numeric panel of the two tables, used to compute each entrant's current form.
    """
    completed_races = materialize(race.select(*RACE_KEY).distinct())
    upcoming = quali.filter(HAS_RACE_KEY).join(completed_races, list(RACE_KEY), "anti")
    starters = quali_features(upcoming).filter("start_pos IS NOT NULL")
    scored = model.predict(
        starters.join(materialize(current_form(panel)), "entrant", "left")
    )
    scored = scored.select(
        "src_order", *RESULT_KEY, "start_pos", *FORM_COLUMNS, "predicted"
    )
    orderings = {"predicted_rank": ("predicted", "entrant", "src_order")}
    ranked = with_row_numbers(materialize(scored), RACE_KEY, orderings)
    return materialize_csv(
        ranked.withColumn("predicted_rank", F.expr("int(predicted_rank)")), path
    )


def _first_race_top_k(forecasts: DataFrame) -> DataFrame:
    first_event = forecasts.select("event").orderBy(F.asc_nulls_last("event")).limit(1)
    race = materialize(join_null_safe(forecasts, first_event, ["event"], "semi"))
    top_k = top_k_rows(with_ranks(race, tie_break=PAIR_KEY))
    report = top_k.select(*RACE_KEY, "side", "place", "entrant", LABEL, "predicted")
    return report.orderBy("side", "place")
