"""Tests for gradient boosting: parity with MLlib, and team cardinalities too high for MLlib."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.models import boosting, experiments
from rankcast.models.forecaster import Forecaster, TrainingSpec
from rankcast.models.search import Search
from rankcast.models.settings import Setting
from rankcast.operators.features import LABEL, NUMERIC_FEATURES, Features
from rankcast.operators.splits import season_folds
from rankcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal

FAST_SETTING = Setting(n_trees=2, learning_rate=0.5, max_depth=2)


def panel(spark, n_rows, team_expr, label_expr):
    """Build a three-season panel whose numeric features are noise between 0 and 100."""
    noise_cols = {
        name: F.expr(f"pmod(xxhash64(id, '{name}'), 1000) / 10D")
        for name in (*NUMERIC_FEATURES, "points")
    }
    df = spark.range(n_rows, numPartitions=2).withColumns(noise_cols)
    keys = (
        "id quali_order",
        "id race_order",
        "int(2022 + id % 3) season",
        "string(id) entrant",
    )
    other_cols = (
        "string(id div 60) event",
        f"lpad({team_expr}, 6, '0') team",
        f"double({label_expr}) {LABEL}",
    )
    return Features(
        materialize(df.selectExpr(*keys, *other_cols, *noise_cols))
    ).fitted()


def shape(model):
    return model.trees.toDebugString.splitlines()[1:]


@pytest.fixture(scope="module")
def few_teams(spark):
    team_expr = "nullif(int(sqrt(id)), 3)"
    label_expr = f"start_pos / 9 + points / 20 + 20 * sin(id) * sin(id) + pmod(hash({team_expr}), 40)"
    return panel(spark, 3_000, team_expr, label_expr)


@pytest.fixture(scope="module")
def many_teams(spark):
    """Build a panel of 50,000 teams, one row per season each; only one team affects the label."""
    label_expr = "if(id div 3 = 31415, 5000, 0) + if(start_pos > 50, 10, 1)"
    return panel(spark, 150_000, "id div 3", label_expr)


@pytest.fixture
def passes(monkeypatch) -> list[RDD]:
    """Record each pass over the cached rows: one for label statistics and one per tree level."""
    original_collect, collected_rdds = RDD.collect, []

    def collect_spy(rdd):
        collected_rdds.append(rdd)
        return original_collect(rdd)

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return collected_rdds


def test_trees_match_mllib(few_teams):
    df, layout = few_teams.labelled, few_teams.layout
    model = Forecaster.fit(
        few_teams, df, Setting(n_trees=12, learning_rate=0.4, max_depth=2)
    )
    vector_df = layout.with_vector(layout.with_team_index(df), "features")
    mllib_model = GBTRegressor(
        labelCol=LABEL, maxIter=12, stepSize=0.2, maxDepth=2
    ).fit(vector_df)
    expected = mllib_model.transform(vector_df).select("race_order", "prediction")
    assert_rows_equal(model.predict(df).select("race_order", "predicted"), expected)
    importances = mllib_model.featureImportances.toArray()
    assert model.trees.featureImportances.toArray() == pytest.approx(importances)
    assert 0.1 < importances[len(NUMERIC_FEATURES) :].sum() < 1


@pytest.mark.parametrize("fraction", [1.0, 0.7])
def test_trees_do_not_depend_on_partitions(few_teams, monkeypatch, fraction):
    params = Setting(2, 0.5, 4, row_fraction=fraction, feature_fraction=fraction)
    reference_model = Forecaster.fit(few_teams, few_teams.labelled, params)
    monkeypatch.setattr(boosting, "MIN_PARTITION_ROWS", 700)
    assert shape(Forecaster.fit(few_teams, few_teams.labelled, params)) == shape(
        reference_model
    )


def test_fit_respects_min_split_gain_and_rejects_invalid_hyperparameters(few_teams):
    df = few_teams.labelled
    assert (
        Forecaster.fit(
            few_teams, df, Setting(2, min_split_gain=1e9)
        ).trees.totalNumNodes
        == 2
    )
    with pytest.raises(RankcastError, match="out of range"):
        Forecaster.fit(few_teams, df, Setting(row_fraction=0))


def test_finds_rare_predictive_team_at_high_cardinality(many_teams):
    scored_df = Forecaster.fit(many_teams, many_teams.labelled, FAST_SETTING).predict(
        many_teams.labelled
    )
    assert_rows_equal(
        scored_df.filter("predicted > 1000").select("team"), [("031415",)] * 3
    )


def test_batch_fit_matches_individual_fits(few_teams):
    folds = season_folds(few_teams.labelled)
    specs = [TrainingSpec(0), TrainingSpec(1, ("form_points", "start_pos"))]
    param_sets = [Setting(n_trees, 0.5, 2, 0.8, 0.8) for n_trees in (1, 2)]
    batch_models = Forecaster.fit_each(few_teams, folds.rows, specs, param_sets)
    individual_models = [
        Forecaster.fit(few_teams, folds.train(fold), params, numeric=numeric)
        for params in param_sets
        for fold, numeric in specs
    ]
    assert list(map(shape, batch_models)) == list(map(shape, individual_models))


def test_pruning_drops_most_split_candidates_and_keeps_the_best():
    rng, n_cells = np.random.default_rng(1), 6_000
    slots = np.arange(n_cells) % 2
    counts = rng.integers(1, 3_000, n_cells)
    totals = (rng.normal(0, 1_000, n_cells) * counts**0.5).astype(int)
    candidates = boosting._prune_split_candidates(
        np.array([slots, np.arange(n_cells), counts, totals])
    )[1]
    assert len(candidates) < n_cells / 20
    for mean in range(-200, 201, 5):
        gains = (totals - mean * counts) ** 2 / (counts * (counts.sum() - counts))
        assert all((gains * (slots == slot)).argmax() in candidates for slot in (0, 1))


def test_search_shares_data_passes_across_folds_and_tree_counts(few_teams, passes):
    Search({"n_trees": (1, 2), "max_depth": (2,)}, n_folds=2).run(
        few_teams, few_teams.labelled
    )
    assert len(passes) == 1 + 2 * 2


def test_backtest_shares_data_passes_across_seasons(few_teams, passes):
    assert experiments.walk_forward(few_teams, FAST_SETTING).count() == 2_000
    assert len(passes) == 1 + FAST_SETTING.n_trees * FAST_SETTING.max_depth


def test_form_ablation_shares_data_passes_across_models(few_teams, passes):
    assert experiments.form_ablation(few_teams, setting=FAST_SETTING).count() == 1_000
    assert len(passes) == 1 + FAST_SETTING.n_trees * FAST_SETTING.max_depth


@pytest.mark.parametrize(
    "setting", [Setting(4, 0.5, 5, min_split_gain=900), Setting(2, 0.5, 0)]
)
def test_rmse_curve_matches_mllib_without_assembling_vectors(
    few_teams, monkeypatch, setting
):
    model = Forecaster.fit(few_teams, few_teams.labelled, setting)
    layout = few_teams.layout
    df = few_teams.labelled.withColumn(
        "team", F.expr("if(race_order % 7 = 0, 'new', team)")
    )
    vector_df = layout.with_vector(
        layout.with_team_index(df), model.trees.getFeaturesCol()
    )
    expected = np.sqrt(model.trees.evaluateEachIteration(vector_df, "squared"))
    monkeypatch.delattr(type(layout), "with_vector")
    assert model.rmse_by_size(df) == pytest.approx(expected, rel=1e-12)
    with pytest.raises(RankcastError, match="no rows"):
        model.rmse_by_size(df.filter("season < 0"))
