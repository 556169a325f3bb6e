"""Random search over boosted-tree hyperparameters, scored by R-squared on expanding-window folds.

Each candidate is fitted once per fold, on all of that fold's training rows. Its folds share one
pass over the data per tree level, so the cost depends on the search space and the number of
candidates: about 140,000 passes for the default search, and 160 for the quick search.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.models.forecaster import Forecaster, TrainingSpec, encode_features
from rankcast.models.settings import (
    QUICK_SEARCH_SPACE,
    N_CANDIDATES,
    SEARCH_SPACE,
    SEED,
    HYPERPARAMETER_SCHEMA,
    Setting,
    sample_hyperparameters,
)
from rankcast.operators.features import LABEL, Features
from rankcast.operators.forecast_errors import regression_metrics
from rankcast.operators.splits import N_FOLDS, row_folds
from rankcast.session import run_concurrently
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize

_SCORES_SCHEMA = f"candidate int, fold int, {HYPERPARAMETER_SCHEMA}, n_train bigint, n_valid bigint, r2 double"


@dataclass(frozen=True)
class SearchResult:
    """Per-fold scores of every candidate, plus the best hyperparameters and their mean score."""

    scores: DataFrame
    best: Setting
    mean_r2: float | None


@dataclass(frozen=True)
class Search:
    """Search space and cross-validation settings."""

    space: Mapping[str, Sequence[float]] = field(default_factory=SEARCH_SPACE.copy)
    n_candidates: int = N_CANDIDATES
    n_folds: int = N_FOLDS
    seed: int = SEED

    def run(self, features: Features, rows: DataFrame) -> SearchResult:
        """Run the search on ``rows``, a subset of the labelled ``features``."""
        folds = row_folds(rows, self.n_folds)
        candidates = sample_hyperparameters(self.space, self.n_candidates, self.seed)
        spark = features.fitted().panel.sparkSession
        encoded_df = encode_features(
            folds.rows.filter("valid_fold >= 0"), features.layout, features.medians
        )
        unused_cols = set(folds.rows.columns) - {"valid_fold", LABEL}
        encoded_folds = replace(folds, rows=materialize(encoded_df.drop(*unused_cols)))

        def evaluate(model: Forecaster, spec: TrainingSpec) -> tuple:
            metrics_df = regression_metrics(
                model.predict_encoded(encoded_folds.valid(spec.fold))
            )
            # Round because the last digits of a floating-point sum depend on partitioning.
            return metrics_df.select("n_rows", F.round("r2", 10)).first()

        specs = [TrainingSpec(fold) for fold in range(self.n_folds)]
        results = Forecaster.fit_each(
            features, folds.rows, specs, candidates, self.seed, evaluate
        )
        trials = product(enumerate(candidates, 1), range(self.n_folds))
        score_rows = [
            (candidate, fold, *params, folds.n_train(fold), *metrics)
            for ((candidate, params), fold), metrics in zip(
                trials, results, strict=True
            )
        ]
        scores_df = materialize(
            with_best_candidate(create_local_df(spark, score_rows, _SCORES_SCHEMA))
        )
        best_row = scores_df.filter("is_best").first()
        best_params = Setting(*(best_row[name] for name in Setting._fields))
        return SearchResult(scores_df, best_params, best_row.mean_r2)


QUICK_SEARCH = Search(QUICK_SEARCH_SPACE, n_candidates=4)


def with_best_candidate(scores_df: DataFrame) -> DataFrame:
    """Add each candidate's ``mean_r2`` across folds and ``is_best``; ties go to the lowest ID.

    ``scores_df`` has one row per candidate and fold, regardless of the dataset size.
    """
    candidate_window = Window.partitionBy("candidate").orderBy("fold")
    candidate_window = candidate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_window = Window.partitionBy("fold").orderBy(
        F.desc_nulls_last("mean_r2"), "candidate"
    )
    means_df = scores_df.withColumn("mean_r2", F.avg("r2").over(candidate_window))
    return means_df.withColumn("is_best", F.row_number().over(rank_window) == 1)
