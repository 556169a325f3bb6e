"""Ranking metrics for race forecasts: winner, podium and top-ten accuracy.

``group_cols`` lists extra columns, such as the forecaster, that identify a race together with
season and event. Ties are broken by entrant, then by the columns in ``tie_break``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.operators.forecast_errors import ERROR_METRICS, regression_metrics
from rankcast.operators.joins import stack
from rankcast.operators.ordered import with_row_numbers
from rankcast.racing import TOP_PLACES
from rankcast.schemas import RACE_KEY

HIT_COLUMNS = tuple(f"{name}_hits" for name in TOP_PLACES)
RATE_COLUMNS = tuple(f"{name}_rate" for name in TOP_PLACES)
MAX_TOP_K = max(TOP_PLACES.values())
SIDES = ("actual", "predicted")


def race_keys(group_cols: Sequence[str]) -> list[str]:
    """Return the columns that uniquely identify a ranked race."""
    return list(dict.fromkeys((*group_cols, *RACE_KEY)))


def with_ranks(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    forecast: str = "predicted",
) -> DataFrame:
    """Add ``actual_rank`` and ``predicted_rank`` within each race, with no gaps or ties."""
    orderings = {
        "actual_rank": ("finish_pos", "entrant", *tie_break),
        "predicted_rank": (forecast, "entrant", *tie_break),
    }
    ranked = with_row_numbers(scored, race_keys(group_cols), orderings)
    return ranked.withColumns(
        {rank_col: F.expr(f"int({rank_col})") for rank_col in orderings}
    )


def top_k_rows(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Return each race's actual and predicted top ``k``, unpivoted to ``side`` and ``place``."""
    stack_args = ", ".join(f"'{side}', {side}_rank" for side in SIDES)
    unpivoted = ranked.selectExpr("*", f"stack(2, {stack_args}) AS (side, place)")
    return unpivoted.filter(f"place <= {k}").drop("actual_rank", "predicted_rank")


def race_hits(ranked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each race's actual and predicted winners and top-k overlaps (``HIT_COLUMNS``).

    Overlap is by entrant name, so a duplicate entrant counts once; nulls count as one name.
    """
    top_entrant_aggs = (F.expr(f"""sort_array(collect_list(
                    if({side}_rank <= {MAX_TOP_K}, struct({side}_rank, entrant), NULL)
                )).entrant AS {side}""") for side in SIDES)
    races = ranked.groupBy(*race_keys(group_cols)).agg(
        F.expr("count(*) AS n_rows"), *top_entrant_aggs
    )
    return races.selectExpr(
        *race_keys(group_cols),
        "n_rows",
        *(f"{side}[0] AS {side}_winner" for side in SIDES),
        *(
            f"size(array_intersect(slice(actual, 1, {k}), slice(predicted, 1, {k}))) AS {name}_hits"
            for name, k in TOP_PLACES.items()
        ),
    )


def rates_from_hits() -> list[Column]:
    """Build ``RATE_COLUMNS`` as total hits over ``k * n_events``, even with under k entrants."""
    return [
        F.expr(f"try_divide({name}_hits, {k} * n_events) AS {name}_rate")
        for name, k in TOP_PLACES.items()
    ]


def ranking_accuracy(hits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group's races into ``n_events``, ``HIT_COLUMNS`` and ``RATE_COLUMNS``."""
    hit_sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in HIT_COLUMNS)
    totals = hits.groupBy(*group_cols).agg(F.expr("count(*) AS n_events"), *hit_sums)
    return totals.select("*", *rates_from_hits())


def scorecard(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    forecast: str = "predicted",
) -> DataFrame:
    """Compute error and ranking metrics per group, ranking by the ``forecast`` expression."""
    hits = race_hits(with_ranks(scored, group_cols, tie_break, forecast), group_cols)
    metrics = stack(
        [regression_metrics(scored, group_cols), ranking_accuracy(hits, group_cols)]
    )
    metric_cols = ("n_rows", "n_events", *ERROR_METRICS, *HIT_COLUMNS, *RATE_COLUMNS)
    return metrics.groupBy(*group_cols).agg(
        *(F.expr(f"max({name}) AS {name}") for name in metric_cols)
    )
