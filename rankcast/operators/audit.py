"""Consistency checks on race results before they are used as training labels.

Duplicates and conflicts are rare, so an aggregation over a few columns first finds the candidate
rows, and only those are shuffled with their text columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.numbers import to_number
from rankcast.operators.joins import (
    disable_broadcast,
    probably_among,
    stack,
    union_by_kind,
)
from rankcast.operators.ordered import with_preceding_min_max
from rankcast.schemas import QUALI, RACE, RACE_KEY, RESULT_KEY
from rankcast.sources.workspace import materialize

VIOLATION_COLUMNS = ("n_shared", "n_gaps", "n_points_conflicts", "n_grid_conflicts")


def audit_races(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Count placed rows, winners and ``VIOLATION_COLUMNS`` per race with a season and an event.

    Violations are positions shared by several rows, gaps in the position sequence, rows with more
    points than a better-placed row, and entrants whose grid positions in the two tables do not
    overlap. A race is ``suspect`` if it has any violation or does not have exactly one winner.
    Rows that differ only in ``src_order`` count once.
    """
    keyed_df = race.dropna(subset=list(RACE_KEY))
    counts_df = stack([_place_counts(keyed_df), _grid_conflicts(quali, race)])
    aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_placed", "n_winners", *VIOLATION_COLUMNS)
    }
    aggs["n_shared"] = "count(DISTINCT shared_place)"
    audit_df = counts_df.groupBy(*RACE_KEY).agg(
        *(F.expr(aggs[name]).alias(name) for name in aggs)
    )
    return audit_df.withColumn(
        "suspect", F.expr(f"n_winners != 1 OR {' + '.join(VIOLATION_COLUMNS)} > 0")
    )


def suspect_results(race: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return all rows of the races flagged suspect in ``audit_df``, which has one row per race."""
    suspect_keys_df = disable_broadcast(audit_df.filter("suspect").select(*RACE_KEY))
    # Use an inner join: Spark would push a semi join below any join that has filtered ``race``.
    return race.join(suspect_keys_df, list(RACE_KEY)).select(*race.columns)


def _place_counts(race: DataFrame) -> DataFrame:
    """Return partial audit counts, one row per race, position and points value."""
    # Sort by points descending so that rows sharing a position do not count as points conflicts.
    preceding_aggs = {"fewest_ahead": (F.min, "score"), "place_ahead": (F.max, "place")}
    return with_preceding_min_max(
        _count_by_place_and_score(race), RACE_KEY, ["place", "-score"], preceding_aggs
    ).selectExpr(
        *RACE_KEY,
        "n AS n_placed",
        "if(place = 1, n, 0) AS n_winners",
        "if(n > 1 OR place = place_ahead, place, NULL) AS shared_place",
        "int(place - coalesce(place_ahead, 0) > 1) AS n_gaps",
        "if(score > fewest_ahead, n, 0) AS n_points_conflicts",
    )


def _count_by_place_and_score(race: DataFrame) -> DataFrame:
    """Count distinct placed rows as ``n`` per race, ``place`` and ``score``.

    Unplaced rows produce a null ``place`` and an ``n`` of 0, so that every race is in the output.
    """
    numeric_cols = {"place": to_number("pos"), "score": to_number("points")}
    group_key = (*RACE_KEY, *numeric_cols)
    df = race.drop("src_order").withColumns(numeric_cols)
    df = df.withColumn("place", F.expr("if(place >= 1 AND place % 1 = 0, place, NULL)"))
    counts_df = materialize(df.groupBy(*group_key).agg(F.expr("count(place) AS n")))
    # Duplicates must share a place and score. The filter keeps all of a place's rows or none.
    deduped_counts_df = (
        probably_among(df, counts_df.filter("n > 1"), "season, event, place")
        .groupBy(*df.columns)
        .agg(F.expr("count(place) AS copies"))
        .groupBy(*group_key)
        .agg(F.expr("count(*) AS n"), F.expr("sum(copies) AS with_copies"))
        .filter("with_copies > 1")
    )
    return stack(
        [counts_df.filter("n <= 1"), materialize(deduped_counts_df.drop("with_copies"))]
    )


def _grid_conflicts(quali: DataFrame, race: DataFrame) -> DataFrame:
    results_df = union_by_kind({QUALI: quali, RACE: race})
    grids_df = results_df.select(
        *RESULT_KEY, "kind", to_number("grid").alias("grid")
    ).dropna()
    grids_df = grids_df.withColumn("key", F.xxhash64(*RESULT_KEY))
    # If all grid positions for a hash are equal there is no conflict, even with hash collisions.
    ranges_df = grids_df.groupBy("key").agg(
        F.expr("min(grid) < max(grid) AS differing")
    )
    return materialize(
        probably_among(grids_df, ranges_df.filter("differing"), "key")
        .groupBy(*RESULT_KEY, "grid")
        .agg(F.expr("min(kind) AS one"), F.expr("max(kind) AS other"))
        .groupBy(*RESULT_KEY)
        .agg(
            F.expr(
                "int(min(one) != max(other) AND every(one = other)) AS n_grid_conflicts"
            )
        )
        .filter("n_grid_conflicts > 0")
    )
