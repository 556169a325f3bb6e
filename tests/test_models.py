"""Tests for training, hyperparameter search and backtesting, using small models for speed."""

import math
from collections import defaultdict
from operator import itemgetter
from statistics import correlation, fmean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankcast.errors import NotEnoughDataError
from rankcast.models import experiments
from rankcast.models.chances import PROBABILITY_CUTOFFS, finish_probabilities
from rankcast.models.forecaster import Forecaster
from rankcast.models.search import Search, with_best_candidate
from rankcast.models.settings import SEARCH_SPACE, Setting, sample_hyperparameters
from rankcast.operators.features import NUMERIC_FEATURES, FeatureLayout, Features
from rankcast.operators.splits import (
    Folds,
    split_holdout,
    race_folds,
    row_folds,
    season_folds,
)
from rankcast.plans import forecast
from rankcast.queries import inputs
from rankcast.queries.panel_sql import NUMERIC_PANEL, QUALI_FEATURES
from rankcast.schemas import PAIR_KEY
from rankcast.session import run_concurrently
from rankcast.sources.tables import create_local_df, read_table
from tests.helpers import (
    assert_rows_equal,
    read_csv_output,
    get_data_dir,
    connect_duckdb,
)

FAST_SETTING = Setting(n_trees=6, learning_rate=0.4, max_depth=2)
FAST_SEARCH = Search(
    {"n_trees": (1, 30), "max_depth": (2, 9), "row_fraction": (0.8,)}, 4, 3
)
SINGLE_TRIAL_SEARCH = Search(
    {name: [value] for name, value in FAST_SETTING._asdict().items()}, n_folds=1
)


@pytest.fixture(scope="module")
def features(spark, sample):
    return inputs.features(spark, sample)


@pytest.fixture(scope="module")
def model(features):
    return Forecaster.fit(features, split_holdout(features.labelled)[0], FAST_SETTING)


def rmse(rows, column="predicted"):
    return math.sqrt(fmean((row.finish_pos - row[column]) ** 2 for row in rows))


def compute_baseline_rmse(features):
    train_df, test_df = split_holdout(features.labelled)
    return rmse(
        test_df.withColumn(
            "predicted", train_df.agg(F.avg("finish_pos")).scalar()
        ).collect()
    )


def test_sampled_hyperparameters_are_distinct_deterministic_and_in_search_space():
    samples = sample_hyperparameters()
    assert len(
        set(samples)
    ) == 50 and samples == sample_hyperparameters() != sample_hyperparameters(seed=1)
    assert all(
        value in SEARCH_SPACE[name]
        for s in samples
        for name, value in s._asdict().items()
    )
    assert len(sample_hyperparameters({"max_depth": (3, 5, 5)})) == 2


def test_best_candidate_breaks_ties_by_lowest_id_and_ranks_nulls_last(spark):
    scores = [
        (1, 0, None),
        (1, 1, None),
        (2, 0, -0.5),
        (2, 1, None),
        (3, 0, -0.25),
        (3, 1, -0.75),
    ]
    result_df = with_best_candidate(
        create_local_df(spark, scores, "candidate int, fold int, r2 double")
    )
    assert_rows_equal(
        result_df.filter("is_best").select("candidate", "mean_r2"), [(2, -0.5)] * 2
    )


def test_twenty_rows_yield_five_folds_with_three_validation_rows(features):
    members_df = row_folds(features.labelled.orderBy(*PAIR_KEY).limit(20)).members()
    bounds_df = members_df.groupBy("fold", "role").agg(
        F.min("row_idx"), F.max("row_idx")
    )
    expected = [(i, "train", 0, 4 + 3 * i) for i in range(5)]
    assert_rows_equal(
        bounds_df, expected + [(i, "valid", 5 + 3 * i, 7 + 3 * i) for i in range(5)]
    )


def test_insufficient_data_raises_error(spark, sample, features):
    five_row_df = features.labelled.limit(5)
    with pytest.raises(NotEnoughDataError, match="at least 6 labelled rows"):
        Search().run(features, five_row_df)
    with pytest.raises(NotEnoughDataError, match="at least 6 dated races"):
        race_folds(five_row_df, read_table(spark, sample, "event_schedule"))
    with pytest.raises(NotEnoughDataError, match="no training rows"):
        experiments.holdout_forecasts(features, season=1900)


def test_search_accepts_minimum_of_six_rows(features):
    six_row_df = features.labelled.orderBy(*PAIR_KEY).limit(6)
    scores_df = Search({"n_trees": (2,)}).run(features, six_row_df).scores
    assert_rows_equal(
        scores_df.select("n_train", "n_valid", "r2"),
        [(n, 1, None) for n in range(1, 6)],
    )


def test_every_training_bucket_affects_candidate_score(features):
    def score(corrupted_bucket):
        condition = f"season < 2018 AND pmod(xxhash64(quali_order, race_order), 5) = {corrupted_bucket}"
        df = features.labelled.withColumn(
            "finish_pos", F.expr(f"if({condition}, 999, finish_pos)")
        )
        return SINGLE_TRIAL_SEARCH.run(features, df).mean_r2

    clean_score, *corrupted_scores = run_concurrently(
        features.panel.sparkSession, score, range(-1, 5)
    )
    assert (
        clean_score > 0.3
        and len(set(corrupted_scores)) == 5
        and max(corrupted_scores) < 0
    )


def test_supports_high_cardinality_teams_and_seasons(spark, features):
    teams_df = spark.range(10_001).selectExpr("string(id) AS team")
    wide_features = Features(features.panel)
    vars(wide_features)["layout"] = FeatureLayout.fit(teams_df)
    df = (
        features.labelled.orderBy(*PAIR_KEY).limit(30).withColumn("team", F.lit("9999"))
    )
    assert (
        Forecaster.fit(wide_features, df, Setting(1, max_depth=1)).trees.numFeatures
        == 10_012
    )
    assert (
        season_folds(spark.range(1_002).selectExpr("int(id) AS season")).n_folds
        == 1_001
    )


def test_sparse_inputs_match_feature_vector(spark, odd):
    feature_set = inputs.features(spark, odd)
    indexed_df = feature_set.layout.with_team_index(feature_set.labelled)
    vector_df = feature_set.layout.with_vector(indexed_df, "vector").select(
        *PAIR_KEY, "vector"
    )
    expected = [
        (*key, index, value)
        for *key, vector in vector_df.collect()
        for index, value in enumerate(vector.toArray().tolist())
        if index < len(NUMERIC_FEATURES) or value
    ]
    sparse_df = feature_set.layout.each_input(feature_set.labelled)
    assert_rows_equal(
        sparse_df.select(*PAIR_KEY, "feature_index", "feature_value"), expected
    )


def test_model_beats_training_mean_baseline(features, model):
    predictions = model.predict(split_holdout(features.labelled)[1]).collect()
    assert rmse(predictions) < 0.8 * compute_baseline_rmse(features)


def test_fit_is_independent_of_holdout_labels_and_partitioning(features, model):
    modified_label = F.expr("if(season >= 2024, 30 - finish_pos, finish_pos)")
    modified_features = Features(
        features.panel.withColumn("finish_pos", modified_label).repartition(5, "team")
    )
    forecasts_df = experiments.holdout_forecasts(
        modified_features, setting=FAST_SETTING
    )
    expected = model.predict(split_holdout(features.labelled)[1])
    assert_rows_equal(
        forecasts_df.select(*PAIR_KEY, "predicted"),
        expected.select(*PAIR_KEY, "predicted"),
    )


def test_each_tree_shrinks_residual_by_learning_rate(features):
    """With one feature and one leaf per value, each iteration scales the error by the same factor."""
    inputs_and_label = {
        "start_pos": F.expr("double(quali_order % 2)"),
        "quali_pos": F.expr("double(race_order % 2)"),
        "finish_pos": F.expr("double(100 * (quali_order % 2) + 8 * (race_order % 2))"),
        "team": F.lit("Azul"),
    }
    keys_df = features.panel.sparkSession.range(64).selectExpr(
        "id quali_order", "id div 2 race_order"
    )
    df = keys_df.withColumns(
        inputs_and_label | dict.fromkeys(features.medians, F.lit(0.0))
    )
    params = Setting(n_trees=3, learning_rate=0.25, max_depth=1)
    fitted_model = Forecaster.fit(
        features, df, params, numeric=("start_pos", "quali_pos")
    )
    assert fitted_model.rmse_by_size(df) == pytest.approx([4, 3, 2.25])


def test_feature_importances(features, model):
    importances = sorted(model.importances().collect())
    assert [row.feature_index for row in importances] == list(
        range(features.layout.width)
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert (
        max(importances, key=lambda row: row.importance).feature_name
        in NUMERIC_FEATURES
    )


def test_saved_model_forecasts_upcoming_races(spark, odd, tmp_path):
    feature_set = inputs.features(spark, odd)
    train_df = feature_set.labelled.withColumn("finish_pos", F.col("start_pos"))
    fitted_model = Forecaster.fit(feature_set, train_df, FAST_SETTING)
    for _ in range(2):
        fitted_model.save(str(tmp_path / "model"))
    loaded_model = Forecaster.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        loaded_model.predict(feature_set.panel), fitted_model.predict(feature_set.panel)
    )

    tables = inputs.results(spark, odd)
    path = str(tmp_path / "forecasts")
    rows = forecast.forecast_upcoming(
        loaded_model, **tables, panel=feature_set.panel, path=path
    ).collect()
    upcoming_sql = f"""
        SELECT src_order, season, event, entrant, start_pos,
               coalesce(finish, $form_finish), coalesce(points, $form_points),
               coalesce(quali, $form_quali)
        FROM quali_results JOIN ({QUALI_FEATURES}) USING (src_order)
        ANTI JOIN race_results USING (season, event)
        LEFT JOIN (
            SELECT entrant, avg(finish_pos) finish, avg(points) points, avg(quali_pos) quali
            FROM (FROM ({NUMERIC_PANEL}) WHERE event_seq IS NOT NULL QUALIFY row_number() OVER (
                PARTITION BY entrant ORDER BY (event_seq, quali_order, race_order) DESC) <= 3)
            GROUP BY entrant
        ) USING (entrant)
        WHERE season IS NOT NULL AND event IS NOT NULL AND start_pos IS NOT NULL"""
    expected = connect_duckdb(odd).execute(upcoming_sql, feature_set.medians).fetchall()
    assert_rows_equal([row[:8] for row in rows], expected)
    assert (
        correlation([row.start_pos for row in rows], [row.predicted for row in rows])
        > 0.9
    )
    ranks_by_race = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r.predicted, r.entrant is None, r.entrant, r.src_order)
    ):
        ranks_by_race[row.season, row.event].append(row.predicted_rank)
    assert all(
        ranks == list(range(1, len(ranks) + 1)) for ranks in ranks_by_race.values()
    )


def test_search_is_deterministic_and_selects_highest_mean_r2(features):
    result = FAST_SEARCH.run(features, features.labelled)
    rows = result.scores.collect()
    n_rows = features.labelled.count()
    fold_size = n_rows // 4
    expected = [
        (c, f, n_rows - (3 - f) * fold_size, fold_size)
        for c in range(1, 5)
        for f in range(3)
    ]
    assert_rows_equal(
        [(r.candidate, r.fold, r.n_train, r.n_valid) for r in rows], expected
    )
    assert (
        result.best.n_trees == 30
        and result.mean_r2 == max(row.mean_r2 for row in rows) > 0.4
    )
    assert result.mean_r2 == pytest.approx(fmean(row.r2 for row in rows if row.is_best))
    repartitioned_result = FAST_SEARCH.run(features, features.labelled.repartition(3))
    assert sorted(repartitioned_result.scores.collect()) == sorted(rows)


def test_folds_do_not_leak_validation_or_future_data(features):
    folds = row_folds(features.labelled)
    corrupted_cols = {
        "finish_pos": F.expr("if(valid_fold >= 2, 99, finish_pos)"),
        "q1_s": F.expr("if(valid_fold > 2, row_idx, q1_s)"),
    }
    corrupted_folds = Folds(folds.rows.withColumns(corrupted_cols), folds.stretches)
    expected, actual = (
        experiments.fold_forecasts(features, splits, FAST_SETTING)
        .filter("fold <= 2")
        .drop("finish_pos")
        for splits in (folds, corrupted_folds)
    )
    assert_rows_equal(actual, expected)


def test_backtest_returns_forecasts_and_writes_reports(features, tmp_path):
    rows = forecast.backtest(features, FAST_SEARCH, str(tmp_path)).collect()
    train_df, test_df = split_holdout(features.labelled)
    assert_rows_equal([row[:2] for row in rows], test_df.select(*PAIR_KEY))
    assert all(row.predicted_round == round(row.predicted) for row in rows)
    assert rows[0].rmse == pytest.approx(rmse(rows))
    assert rmse(rows) < compute_baseline_rmse(features)

    header, (metrics,) = read_csv_output(tmp_path / "metrics")
    events = sorted({row.event for row in rows})
    assert header[:3] == ["n_train", "n_test", "n_events"]
    assert list(map(int, metrics[:3])) == [train_df.count(), len(rows), len(events)]
    assert len(read_csv_output(tmp_path / "best_setting")[1]) == 1
    race_rows = [row for row in rows if row.event == events[0]]
    expected_top_five = [
        (events[0], ranking_type, str(rank), row.entrant)
        for ranking_type, column in (
            ("actual", "finish_pos"),
            ("predicted", "predicted"),
        )
        for rank, row in enumerate(sorted(race_rows, key=itemgetter(column))[:5], 1)
    ]
    assert_rows_equal(
        [row[1:5] for row in read_csv_output(tmp_path / "first_race")[1]],
        expected_top_five,
    )


def test_empty_holdout_returns_no_rows(features, tmp_path):
    assert (
        forecast.backtest(features, Search(), str(tmp_path), holdout=2099).collect()
        == []
    )


def test_walk_forward(features, tmp_path):
    recent_features = Features(
        features.panel.filter("season BETWEEN 2022 AND 2024 OR season IS NULL")
    )
    rows = forecast.backtest_every_season(
        recent_features, str(tmp_path), FAST_SETTING
    ).collect()
    labelled_rows = recent_features.labelled.filter("season IS NOT NULL").collect()
    expected = []
    for row in labelled_rows:
        if train_labels := [
            other.finish_pos for other in labelled_rows if other.season < row.season
        ]:
            expected.append(
                (
                    row.quali_order,
                    row.race_order,
                    len(train_labels),
                    fmean(train_labels),
                )
            )
    assert_rows_equal(
        [(*row[:2], row.n_train, row.train_mean) for row in rows], expected
    )
    assert rmse(rows) < rmse(rows, "train_mean")
    assert [
        record[0] for record in read_csv_output(tmp_path / "season_metrics")[1]
    ] == ["2023", "2024"]


def test_walk_forward_matches_single_holdout(features):
    recent_features = Features(features.panel.filter("season BETWEEN 2022 AND 2024"))
    walk_forward_df = experiments.walk_forward(recent_features, FAST_SETTING).filter(
        "season = 2024"
    )
    holdout_df = experiments.holdout_forecasts(recent_features, 2024, FAST_SETTING)
    assert_rows_equal(
        walk_forward_df.drop("n_train", "train_mean"),
        holdout_df.drop("predicted_round"),
    )


def test_ablation_excludes_form_features_from_one_model(features):
    perturbed_df = features.panel.filter("season = 2024").withColumns(
        {
            "race_order": -F.col("race_order"),
            "form_finish": F.lit(40.0),
            "form_quali": F.lit(40.0),
        }
    )
    augmented_features = Features(features.panel.unionByName(perturbed_df))
    rows = experiments.form_ablation(augmented_features, setting=FAST_SETTING).collect()
    rows_by_key = {row[:2]: row for row in rows}
    pairs = [(row, rows_by_key[row.quali_order, -row.race_order]) for row in rows]
    assert all(row.predicted_without == other.predicted_without for row, other in pairs)
    assert any(row.predicted_with != other.predicted_with for row, other in pairs)
    expected_rmses = (rmse(rows, "predicted_with"), rmse(rows, "predicted_without"))
    assert (rows[0].rmse_with, rows[0].rmse_without) == pytest.approx(expected_rmses)


def test_boosting_curve_ends_at_full_model_rmse(features, model):
    curve = sorted(
        experiments.boosting_curve(features, 2024, FAST_SETTING, step=2).collect()
    )
    expected_rmses = [
        rmse(model.predict(df).collect()) for df in split_holdout(features.labelled)
    ]
    assert [row.n_trees for row in curve] == [2, 4, 6]
    assert curve[0].train_rmse > curve[1].train_rmse > curve[2].train_rmse
    assert curve[-1][3:] == pytest.approx(
        (compute_baseline_rmse(features), *expected_rmses)
    )


def test_boosting_curve_has_null_rmse_for_empty_splits(features):
    assert_rows_equal(
        experiments.boosting_curve(features, 1900, FAST_SETTING, 6),
        [(6, 0, 0, None, None, None)],
    )


def test_probabilities_are_normalized_monotonic_and_beat_uniform_baseline(spark):
    event_with_small_races = F.expr("if(race_order % 7 = 0, event || ' junior', event)")
    panel_df = inputs.features(spark, get_data_dir("sf0.01")).panel
    feature_set = Features(panel_df.withColumn("event", event_with_small_races))
    rows = finish_probabilities(feature_set, setting=FAST_SETTING).collect()
    rows_by_event = defaultdict(list)
    holdout_df = split_holdout(feature_set.labelled)[1].filter("event IS NOT NULL")
    window = Window.orderBy("finish_pos", F.asc_nulls_last("entrant"), *PAIR_KEY)
    ranks_df = holdout_df.select(
        *PAIR_KEY, F.row_number().over(window.partitionBy("event"))
    )
    assert_rows_equal([(*row[:2], row.actual_rank) for row in rows], ranks_df)
    for row in rows:
        assert 0 <= row.p_win <= row.p_podium <= row.p_top10 <= 1
        rows_by_event[row.event].append(row)
    for column, k in PROBABILITY_CUTOFFS.items():
        for race_rows in rows_by_event.values():
            assert sum(row[column] for row in race_rows) == pytest.approx(
                min(k, len(race_rows))
            )
        brier_score = fmean((row[column] - (row.actual_rank <= k)) ** 2 for row in rows)
        uniform_score = fmean(
            (min(k / row.n_field, 1) - (row.actual_rank <= k)) ** 2 for row in rows
        )
        assert brier_score < uniform_score
    assert finish_probabilities(feature_set, 2099, Setting(n_trees=1)).collect() == []


def test_finish_probabilities_avoids_broadcast_joins(features, capsys):
    finish_probabilities(features, setting=Setting(n_trees=1)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
