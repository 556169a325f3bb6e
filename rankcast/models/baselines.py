"""Naive baseline forecasts for benchmarking trained models."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.models.search import with_best_candidate
from rankcast.operators.features import LABEL
from rankcast.operators.forecast_errors import regression_metrics
from rankcast.operators.ranking import HIT_COLUMNS, scorecard
from rankcast.operators.splits import N_FOLDS, row_folds
from rankcast.operators.timeline import HAS_RACE_KEY
from rankcast.schemas import PAIR_KEY, RESULT_KEY

BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


class LabelSummary(NamedTuple):
    """Row count, mean and population variance of the label (finishing position)."""

    n_rows: int
    mean: float | None
    variance: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "LabelSummary":
        return cls(*df.agg(F.count("*"), F.avg(LABEL), F.var_pop(LABEL)).first())

    def rmse_of(self, constant: float | None) -> float | None:
        """Return the RMSE of predicting ``constant`` for every row."""
        if constant is None or not self.n_rows:
            return None
        return math.sqrt(self.variance + (self.mean - constant) ** 2)


def baseline_scores(labelled_df: DataFrame) -> DataFrame:
    """Evaluate the recent-form and starting-grid baselines for each season."""
    unpivot_expr = (
        "stack(2, 'form', form_finish, 'grid', start_pos) AS (baseline, predicted)"
    )
    scored_df = labelled_df.filter(HAS_RACE_KEY).selectExpr(
        *RESULT_KEY, LABEL, unpivot_expr
    )
    # Round so that means differing only by floating-point error rank as ties.
    order_expr = "round(predicted, 6)"
    group_cols = ["baseline", "season"]
    return scorecard(
        scored_df.filter("predicted IS NOT NULL"), group_cols, forecast=order_expr
    ).drop(*HIT_COLUMNS)


def blend_scores(
    labelled_df: DataFrame,
    weights: Sequence[float] = BLEND_WEIGHTS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate grid/form blends on expanding-window folds. ``weights`` apply to the grid."""
    input_df = labelled_df.select(
        *PAIR_KEY, *RESULT_KEY, "start_pos", "form_finish", LABEL
    )
    candidates = ", ".join(f"{i}, {weight}D" for i, weight in enumerate(weights, 1))
    scored_df = (
        row_folds(input_df, n_folds)
        .rows.filter("valid_fold >= 0")
        .selectExpr("*", f"stack({len(weights)}, {candidates}) AS (candidate, weight)")
        .selectExpr("*", "weight * start_pos + (1 - weight) * form_finish AS predicted")
    )
    metrics_df = regression_metrics(
        scored_df, ["candidate", "valid_fold", "weight"]
    ).selectExpr("candidate", "valid_fold AS fold", "weight", "n_rows AS n_valid", "r2")
    return with_best_candidate(metrics_df)
