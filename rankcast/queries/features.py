"""Queries for feature engineering, encoding, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import drift
from rankcast.operators.features import (
    LABEL,
    IS_LABELLED,
    FeatureLayout,
    Features,
    indicator_name,
)
from rankcast.operators.form import FORM_COLUMNS
from rankcast.operators.splits import race_folds, row_folds, split_name, split_sizes
from rankcast.operators.timeline import HAS_RACE_KEY
from rankcast.queries import inputs
from rankcast.racing import HOLDOUT_SEASON
from rankcast.schemas import PAIR_KEY, RACE_KEY, RESULT_KEY
from rankcast.sources.tables import read_table
from rankcast.sources.workspace import materialize


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table used for both tuning and forecasting."""
    return Features.build(inputs.panel(spark, data_dir)).table()


def build_features_bleed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with form windows that span entrants, to reproduce legacy results."""
    return Features.build(inputs.panel(spark, data_dir), bleed=True).table()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each season's feature drift from all earlier seasons, to show when to retrain."""
    return drift.feature_drift(Features.build(inputs.panel(spark, data_dir)).labelled)


def one_hot_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and name of the active one-hot team feature for each panel row."""
    teams_df = inputs.panel(spark, data_dir).select(*PAIR_KEY, "team")
    layout = FeatureLayout.fit(teams_df)
    return layout.with_team_index(teams_df).select(
        *PAIR_KEY,
        "team",
        "team_index",
        indicator_name(F.col("team")).alias("feature_name"),
        F.lit(layout.n_teams).alias("n_teams"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each labelled row's feature vector into index/value rows, with its label."""
    features = inputs.features(spark, data_dir)
    return features.layout.each_input(features.labelled).selectExpr(
        *PAIR_KEY,
        "feature_index",
        "feature_value",
        f"{features.layout.width} AS n_features",
        f"{LABEL} AS label",
    )


def holdout_safe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form and team index for training and holdout rows, fitted on training seasons only."""
    predicate = f"{HAS_RACE_KEY} AND season <= {HOLDOUT_SEASON}"
    panel_df = inputs.form_inputs(spark, data_dir, "start_pos", "team").filter(
        predicate
    )
    features = Features.build(panel_df, fit_before=HOLDOUT_SEASON).fitted()
    encoded_df = features.layout.with_team_index(features.labelled).withColumn(
        "split", split_name()
    )
    return encoded_df.select(
        *PAIR_KEY, *RESULT_KEY, "split", *FORM_COLUMNS, "team_index"
    )


def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the panel's training, holdout, unused and unlabelled splits."""
    return split_sizes(inputs.panel(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation rows of five expanding-window folds in timeline order."""
    keys_df = materialize(
        inputs.panel(spark, data_dir).filter(IS_LABELLED).select(*PAIR_KEY, *RESULT_KEY)
    )
    return row_folds(keys_df).members().select("fold", *PAIR_KEY, "row_idx", "role")


def expanding_folds_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign races to five expanding-window folds in date order, without splitting any race."""
    labelled_df = inputs.panel(spark, data_dir).filter(IS_LABELLED)
    folds = race_folds(labelled_df, read_table(spark, data_dir, "event_schedule"))
    return folds.members().select("fold", *RACE_KEY, "race_date", "role", "n_rows")
