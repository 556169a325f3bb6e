"""Recent form features: rolling means over preceding results.

A null result counts toward the window length but is excluded from the mean.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.numbers import mean_ignoring_nulls
from rankcast.operators.ordered import last_n_per_group, with_lags, with_global_lags
from rankcast.operators.timeline import HAS_RACE_KEY, RACE_ORDER
from rankcast.racing import FORM_LENGTH
from rankcast.schemas import PAIR_KEY, RACE_KEY
from rankcast.sources.workspace import materialize

# Maps each form measure to its source column in the panel.
MEASURES = {"finish": "finish_pos", "points": "points", "quali": "quali_pos"}
FORM_COLUMNS = tuple(f"form_{name}" for name in MEASURES)
PREVIOUS_COLUMNS = tuple(f"prev_{name}" for name in MEASURES)
ENTRANT_HISTORY_ORDER = (*RACE_ORDER, *PAIR_KEY)


def with_form(
    rows: DataFrame,
    order: Sequence[str] = ENTRANT_HISTORY_ORDER,
    owner: str = "entrant",
    measures: Mapping[str, str] = MEASURES,
    length: int = FORM_LENGTH,
) -> DataFrame:
    """Add the lag ``prev_<measure>`` and rolling mean ``form_<measure>`` from preceding rows only.

    The window is partitioned by the ``owner`` column. Rows where it is null get null features.
    """
    lag_cols = [f"previous_{offset}" for offset in range(length, 0, -1)]
    has_owner = F.col(owner).isNotNull()
    features = {}
    for name, source in measures.items():
        features[f"prev_{name}"] = F.when(has_owner, F.expr(f"previous_1.{source}"))
        features[f"form_{name}"] = F.when(
            has_owner, mean_ignoring_nulls([f"{c}.{source}" for c in lag_cols])
        )
    lagged = with_lags(rows, [owner], order, list(measures.values()), length)
    return lagged.withColumns(features).drop(*lag_cols)


def with_bleeding_form(panel: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Add form as an unpartitioned rolling mean over the table sorted by entrant.

    Results from the preceding entrant leak into each entrant's first rows. Use this only to
    reproduce figures computed that way; otherwise use ``with_form``.
    """
    lag_cols = [f"previous_{offset}" for offset in range(length, 0, -1)]
    next_entrant_cols = [*(f"{c}.entrant" for c in lag_cols[1:]), "entrant"]

    def mean_of_lagged(source: str) -> Column:
        # An entrant's final result is never a lag value for that entrant, so no mean includes it.
        pairs = zip(lag_cols, next_entrant_cols, strict=True)
        return mean_ignoring_nulls(
            [f"if({a}.entrant = {b}, {a}.{source}, NULL)" for a, b in pairs]
        )

    columns = ["entrant", *MEASURES.values()]
    lagged = with_global_lags(
        materialize(panel), ("entrant", *ENTRANT_HISTORY_ORDER), columns, length
    )
    means = {
        f"form_{name}": mean_of_lagged(source) for name, source in MEASURES.items()
    }
    return lagged.withColumns(means).drop(*lag_cols)


def current_form(panel: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each entrant's form for an upcoming race from their latest ``length`` results."""
    results = panel.filter(f"{HAS_RACE_KEY} AND entrant IS NOT NULL")
    latest = last_n_per_group(results, ["entrant"], (*RACE_KEY, *PAIR_KEY), length)
    means = (F.avg(source).alias(f"form_{name}") for name, source in MEASURES.items())
    return latest.groupBy("entrant").agg(*means)


def team_form(panel: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Aggregate results by team and race, and add each team's form over its preceding races."""
    team_results = (
        panel.filter(f"{HAS_RACE_KEY} AND team IS NOT NULL")
        .groupBy("team", *RACE_KEY)
        .agg(
            F.expr("count(*) AS n_cars"),
            F.expr("avg(finish_pos) AS mean_finish"),
            F.expr("sum(points) AS total_points"),
        )
    )
    measures = {"finish": "mean_finish", "points": "total_points"}
    return with_form(team_results, RACE_KEY, "team", measures, length).drop(
        "prev_finish", "prev_points"
    )
