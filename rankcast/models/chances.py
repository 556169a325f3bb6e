"""Convert predicted finishing positions to win, podium and top-ten probabilities.

The top-k probability is a decreasing logistic function of the log predicted position. The curve is
shifted per race so that the probabilities sum to k. Its width is chosen to minimise the Brier score
on the last training season.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.models.forecaster import Forecaster
from rankcast.models.settings import DEFAULT_HYPERPARAMETERS, Setting
from rankcast.operators.features import LABEL, Features
from rankcast.operators.joins import disable_broadcast
from rankcast.operators.ordered import with_row_numbers
from rankcast.operators.splits import split_holdout
from rankcast.racing import HOLDOUT_SEASON, TOP_PLACES
from rankcast.schemas import PAIR_KEY, RACE_KEY, RESULT_KEY
from rankcast.sources.workspace import materialize

PROBABILITY_CUTOFFS = dict(
    zip(("p_win", "p_podium", "p_top10"), TOP_PLACES.values(), strict=True)
)
WIDTHS = (0.1, 0.14, 0.2, 0.28, 0.4, 0.6, 1.0, 2.0)

_BISECTION_STEPS = 50


def finish_probabilities(
    features: Features,
    season: int = HOLDOUT_SEASON,
    setting: Setting = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Predict a top-k probability per ``PROBABILITY_CUTOFFS`` entry for each row of ``season``.

    The model is trained on earlier seasons only. Rows with a null event are not scored.
    """
    train_df, test_df = split_holdout(features.labelled, season)
    model = Forecaster.fit(features, train_df, setting)
    calibration_df = train_df.filter(
        F.col("season") == train_df.agg(F.max("season")).scalar()
    )
    width = _select_best_width(_fields(model, calibration_df))
    probabilities_df = _with_probabilities(
        _fields(model, test_df).withColumn("width", F.lit(width))
    )
    return probabilities_df.select(
        *PAIR_KEY, *RESULT_KEY, "n_field", "actual_rank", *PROBABILITY_CUTOFFS
    )


def _fields(model: Forecaster, df: DataFrame) -> DataFrame:
    """Score rows and add ``actual_rank`` and ``level``, the log predicted position.

    ``level`` is rounded to keep its cardinality low in very large races.
    """
    scored_df = model.predict(df.filter("event IS NOT NULL"))
    level_expr = "round(ln(greatest(predicted, 1)), 3) AS level"
    scored_df = materialize(
        scored_df.selectExpr(*PAIR_KEY, *RESULT_KEY, LABEL, level_expr)
    )
    ranked_df = with_row_numbers(
        scored_df, RACE_KEY, {"actual_rank": (LABEL, "entrant", *PAIR_KEY)}
    )
    return ranked_df.withColumn("actual_rank", F.expr("int(actual_rank)"))


def _select_best_width(df: DataFrame) -> float:
    candidates_df = _with_probabilities(
        df.withColumn("width", F.explode(F.lit(list(WIDTHS))))
    )
    errors = (
        f"pow({name} - int(actual_rank <= {k}), 2)"
        for name, k in PROBABILITY_CUTOFFS.items()
    )
    scores_df = candidates_df.groupBy("width").agg(
        F.expr(f"round(avg({' + '.join(errors)}), 10) AS error")
    )
    best = scores_df.orderBy("error", F.desc("width")).first()
    return best.width if best else WIDTHS[-1]


def _with_probabilities(df: DataFrame) -> DataFrame:
    group_cols = [*RACE_KEY, "width"]
    races_df = (
        df.groupBy(*group_cols, "level")
        .agg(F.expr("count(*) AS n"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sort_array(collect_list(struct(level, n))) levels"),
            F.expr("sum(n) n_field"),
        )
    )
    shifts_df = races_df.withColumns(
        {name: _solve_shift(k) for name, k in PROBABILITY_CUTOFFS.items()}
    ).drop("levels")
    probabilities = {
        name: F.when(F.col("n_field") <= k, 1.0).otherwise(
            _chance(F.col(name), F.col("level"))
        )
        for name, k in PROBABILITY_CUTOFFS.items()
    }
    return df.join(disable_broadcast(materialize(shifts_df)), group_cols).withColumns(
        probabilities
    )


def _solve_shift(k: int) -> Column:
    """Use bisection to find the logistic midpoint at which a race's probabilities sum to ``k``."""

    def add_probability(shift: Column, acc: Column, entry: Column) -> Column:
        return acc + entry["n"] * _chance(shift, entry["level"])

    def bisect_step(low: Column, iteration: Column) -> Column:
        mid = low + (max_shift - min_shift) / F.pow(2.0, iteration)
        total = F.aggregate("levels", F.lit(0.0), partial(add_probability, mid))
        return F.when(total <= k, mid).otherwise(low)

    min_shift = F.expr("-40 * width")
    max_shift = F.expr("element_at(levels, -1).level + 40 * width")
    return F.aggregate(
        F.expr(f"sequence(1, {_BISECTION_STEPS})"), min_shift, bisect_step
    )


def _chance(shift: Column, log_position: Column) -> Column:
    return 1 / (1 + F.exp((log_position - shift) / F.col("width")))
