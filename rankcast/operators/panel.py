"""Build the panel by joining qualifying and race results on season, event and entrant.

The join is an exact, null-safe inner join. Duplicate keys fan out and unmatched rows are
dropped; ``duplicate_keys`` and ``unmatched_results`` report both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.numbers import to_number
from rankcast.operators.joins import join_null_safe, join_skewed, union_by_kind
from rankcast.operators.measures import quali_features
from rankcast.schemas import PAIR_KEY, QUALI, RACE, RACE_KEY, RESULT_KEY

# Disambiguate the columns that exist on both sides of the join.
_QUALI_RENAMES = {
    "src_order": "quali_order",
    "car_no": "quali_car_no",
    "pos": "quali_pos",
    "grid": "start_pos",
}
_RACE_RENAMES = {
    "src_order": "race_order",
    "car_no": "race_car_no",
    "pos": "finish_pos",
    "grid": "race_grid",
}
PANEL_FIELDS = (
    *(
        "team",
        "quali_car_no",
        "race_car_no",
        "quali_pos",
        "start_pos",
        "q1",
        "q2",
        "q3",
    ),
    *("finish_pos", "race_grid", "laps", "time_or_status", "points"),
)


def join_sessions(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Build the panel with unparsed values. Team and start position come from qualifying."""
    joined = join_skewed(
        quali.withColumnsRenamed(_QUALI_RENAMES),
        race.drop("team").withColumnsRenamed(_RACE_RENAMES),
        RESULT_KEY,
        PAIR_KEY,
    )
    return joined.select(*PAIR_KEY, *RESULT_KEY, *PANEL_FIELDS)


def numeric_panel(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Build the panel with numeric qualifying features, ``finish_pos`` and ``points``.

    Strings are parsed before the join, so only the keys and numeric columns are shuffled.
    """
    outcomes = race.select(
        F.expr("src_order AS race_order"),
        *RESULT_KEY,
        to_number("pos").alias("finish_pos"),
        to_number("points").alias("points"),
    )
    features = quali_features(quali).withColumnRenamed("src_order", "quali_order")
    return join_skewed(features, outcomes, RESULT_KEY, PAIR_KEY)


def unmatched_results(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Return unmatched rows and whether the other table lacks the race or only the entrant."""
    results = union_by_kind({QUALI: quali, RACE: race}).select(
        "kind", "src_order", *RESULT_KEY
    )
    presence_aggs = [
        F.expr(f"bool_or(in_{kind}) AS in_{kind}") for kind in (QUALI, RACE)
    ]
    flagged = results.selectExpr(
        "*", f"kind = '{QUALI}' AS in_quali", f"kind = '{RACE}' AS in_race"
    )
    unmatched_keys = (
        flagged.groupBy(*RESULT_KEY).agg(*presence_aggs).filter("in_quali != in_race")
    )
    races = flagged.groupBy(*RACE_KEY).agg(*presence_aggs)
    reasons = races.selectExpr(
        *RACE_KEY,
        "if(in_quali = in_race, 'entrant_missing', 'table_missing') AS reason",
    )
    return join_null_safe(
        join_null_safe(results, unmatched_keys, RESULT_KEY, "semi"), reasons, RACE_KEY
    )


def duplicate_keys(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Return the join keys duplicated in either table, flagging those with conflicting values."""
    results = union_by_kind({QUALI: quali, RACE: race}).drop("src_order")
    row_counts = results.groupBy(*results.columns).count()
    key_counts = row_counts.groupBy(*RESULT_KEY).agg(
        F.expr(f"sum(if(kind = '{QUALI}', count, 0)) AS n_quali"),
        F.expr(f"sum(if(kind = '{RACE}', count, 0)) AS n_race"),
        F.expr(
            f"count_if(kind = '{QUALI}') > 1 OR count_if(kind = '{RACE}') > 1 AS conflicting"
        ),
    )
    return key_counts.filter("n_quali > 1 OR n_race > 1").selectExpr(
        *RESULT_KEY, "n_quali", "n_race", "n_quali * n_race AS n_joined", "conflicting"
    )


def season_profile(results: DataFrame) -> DataFrame:
    """Return each season's exact row count and approximate distinct events, entrants and teams.

    Theta sketches have a fixed size. They are exact up to 16,384 distinct values and within
    about 1% above that, regardless of row order or duplicates.
    """
    estimates = (
        # Hash first so that empty strings, which the sketch would ignore, are counted.
        F.theta_sketch_estimate(
            F.theta_sketch_agg(
                F.expr(f"if({name} IS NULL, NULL, xxhash64({name}))"), 14
            )
        ).alias(f"approx_{name}s")
        for name in ("event", "entrant", "team")
    )
    return results.groupBy("season").agg(F.expr("count(*) AS n_rows"), *estimates)
