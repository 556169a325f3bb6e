"""Queries for recent form: rolling averages of previous results."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import form
from rankcast.operators.form import FORM_COLUMNS, PREVIOUS_COLUMNS
from rankcast.operators.medians import approximate_medians, exact_medians, impute
from rankcast.operators.timeline import DATE_ORDER, with_race_date
from rankcast.plans.form_history import FormHistory
from rankcast.queries import inputs
from rankcast.racing import HOLDOUT_SEASON
from rankcast.schemas import PAIR_KEY, RESULT_KEY
from rankcast.sources.tables import read_table
from rankcast.sources.workspace import materialize, scratch_path

_KEY_COLUMNS = (*PAIR_KEY, *RESULT_KEY)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's previous result and averages over the previous three, across seasons."""
    form_df = form.with_form(inputs.form_inputs(spark, data_dir))
    return form_df.select(*_KEY_COLUMNS, *PREVIOUS_COLUMNS, *FORM_COLUMNS)


def rolling_form_bleed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form over a three-row window that spans entrants, to reproduce legacy results."""
    return form.with_bleeding_form(inputs.form_inputs(spark, data_dir)).select(
        *_KEY_COLUMNS, *FORM_COLUMNS
    )


def rolling_form_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form in date order to avoid leakage from later races. Undated races are excluded."""
    schedule_df = read_table(spark, data_dir, "event_schedule")
    dated_df = with_race_date(inputs.form_inputs(spark, data_dir), schedule_df)
    return form.with_form(dated_df, (*DATE_ORDER, *PAIR_KEY)).select(
        *_KEY_COLUMNS, "race_date", *FORM_COLUMNS
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results per team and race, with form over the team's previous three races."""
    return form.team_form(inputs.panel(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null form values with each column's exact median."""
    form_df = materialize(
        rolling_form(spark, data_dir).select(*PAIR_KEY, *FORM_COLUMNS)
    )
    return impute(form_df, exact_medians(form_df, FORM_COLUMNS))


def approx_form_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the three form medians, for panels where exact medians are too expensive."""
    return approximate_medians(rolling_form(spark, data_dir), FORM_COLUMNS)


def append_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a form table for the training seasons, then append each later season incrementally."""
    results_df = materialize(inputs.form_inputs(spark, data_dir))
    history = FormHistory(spark, scratch_path(spark, "form"))
    history.create(results_df, before=HOLDOUT_SEASON)
    history.catch_up(results_df)
    return history.read().select(*_KEY_COLUMNS, *FORM_COLUMNS)
