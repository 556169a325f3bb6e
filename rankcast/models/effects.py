"""Estimate entrant and team effects on finishing position with two-factor ridge regression.

Entrant cardinality grows with the data, while team cardinality stays nearly constant. Given the
team effects, each entrant effect has a closed form, so entrants are eliminated from the system and
never collected to the driver. The remaining small system for teams is solved by conjugate
gradients, with one aggregation per iteration. One coefficient per team is sent with each task, as
for any linear model.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.operators.features import LABEL, FeatureLayout
from rankcast.sources.workspace import materialize

L2_PENALTY = 10.0
# Convergence tolerance: the maximum residual per row in each team's equation.
TOLERANCE = 1e-4
MAX_STEPS = 1_000


def entrant_team_effects(
    labelled_df: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Estimate effects on finishing position relative to the overall mean; negative is better.

    Minimises the sum of squared residuals plus ``penalty`` times the sum of squared effects.
    """
    entrant_team_df = materialize(
        labelled_df.dropna(subset=["entrant", "team"])
        .groupBy("entrant", "team")
        .agg(F.expr("count(*) AS n"), F.expr(f"sum({LABEL}) AS total"))
    )
    layout = FeatureLayout.fit(entrant_team_df)
    mean = entrant_team_df.selectExpr("sum(total) / sum(n)").scalar()
    entrants_df = materialize(
        layout.with_team_index(
            entrant_team_df.withColumn("excess", F.col("total") - F.col("n") * mean)
        )
        .groupBy("entrant")
        .agg(
            F.expr("collect_list(struct(team_index, n, excess)) AS stints"),
            F.expr("sum(n) AS n_rows"),
            F.expr(f"sum(n) + {penalty}D AS weight"),
            F.expr("sum(excess) AS career_excess"),
        )
    )

    def sum_by_team(df: DataFrame, *exprs: str) -> np.ndarray:
        sums = [F.expr(f"sum({expr})") for expr in exprs]
        totals_df = df.select("*", F.inline("stints")).groupBy("team_index").agg(*sums)
        return (
            np.array(sorted(totals_df.collect()), float)
            .reshape(-1, 1 + len(exprs))
            .T[1:]
        )

    counts, diag_correction, rhs = sum_by_team(
        entrants_df, "n", "n / weight * n", "excess - n * career_excess / weight"
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        (correction,) = sum_by_team(
            entrants_df.withColumn("cars", _sum_team_effects(effects)),
            "n * cars / weight",
        )
        return (counts + penalty) * effects - correction

    tolerances = TOLERANCE * (counts + penalty)
    effects = _conjugate_gradients(
        matvec, rhs, counts + penalty - diag_correction, tolerances
    )
    entrant_effects_df = entrants_df.withColumn(
        "cars", _sum_team_effects(effects)
    ).selectExpr(
        "'entrant' AS role",
        "entrant AS name",
        "n_rows",
        "(career_excess - cars) / weight AS effect",
    )
    team_effects_df = layout.teams.select(
        F.lit("team"),
        "team",
        F.get(_array_literal(counts), "team_index").cast("long"),
        F.get(_array_literal(effects), "team_index"),
    )
    return entrant_effects_df.union(team_effects_df)


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _sum_team_effects(effects: np.ndarray) -> Column:
    """Sum the team effects over all of an entrant's rows."""
    return F.aggregate(
        "stints",
        F.lit(0.0),
        lambda acc, stint: acc
        + stint["n"] * F.get(_array_literal(effects), stint["team_index"]),
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerances: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system with Jacobi-preconditioned conjugate gradients.

    Stops once every equation's residual is within its entry in ``tolerances``.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction, rho = np.zeros_like(rhs), 1.0
    for _ in range(MAX_STEPS):
        if np.all(np.abs(residual) <= tolerances):
            return solution
        preconditioned = residual / diagonal
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise RankcastError(f"The effects did not converge in {MAX_STEPS} steps")
