"""Incrementally update forecaster metrics from a stream of scored forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.operators.forecast_errors import (
    MOMENTS,
    error_moments,
    metrics_from_moments,
    filter_scorable,
)
from rankcast.operators.joins import stack
from rankcast.operators.ranking import (
    MAX_TOP_K,
    HIT_COLUMNS,
    race_hits,
    race_keys,
    rates_from_hits,
    with_ranks,
)
from rankcast.sources.workspace import materialize
from rankcast.streaming.job import IncrementalJob
from rankcast.streaming.store import TableSpec

_GROUP_KEY = ("forecaster", "season")
_GROUP_RACE_KEY = tuple(race_keys(_GROUP_KEY))
_COUNT_COLUMNS = ("n_rows", "n_events", *HIT_COLUMNS)
_RANK_COLUMNS = ("actual_rank", "predicted_rank")


class LiveScores(IncrementalJob):
    """Maintain error metrics and ranking accuracy per forecaster and season.

    Errors are stored as mergeable moments. Each race keeps only its ``contenders``, the rows in the
    top ten by actual or predicted rank, since a late row can only push existing rows down. Each
    batch is ranked together with its races' stored contenders, then those races' previous hits are
    subtracted from the totals and the new hits are added.
    """

    RACES = TableSpec(
        "races",
        "forecaster string, season int, event string, contenders array<struct<"
        "forecast_id: bigint, entrant: string, finish_pos: double, predicted: double, "
        "actual_rank: int, predicted_rank: int>>",
        key=_GROUP_RACE_KEY,
        looked_up_by=_GROUP_RACE_KEY,
    )
    TOTALS = TableSpec(
        "totals",
        ", ".join(
            [
                "forecaster string, season int",
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
            ]
            + [f"{name} double" for name in MOMENTS if name not in _COUNT_COLUMNS]
        ),
        key=_GROUP_KEY,
        looked_up_by=_GROUP_KEY,
    )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return filter_scorable(batch_df)

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        stored_df = self.store.lookup(self.RACES, batch_df.select(*_GROUP_RACE_KEY))
        old_top_df = materialize(
            stored_df.select(*_GROUP_RACE_KEY, F.inline("contenders"))
        )
        ranked_df = with_ranks(
            batch_df.unionByName(old_top_df.drop(*_RANK_COLUMNS)),
            _GROUP_KEY,
            ["forecast_id"],
        )
        new_top_df = materialize(ranked_df.filter(F.least(*_RANK_COLUMNS) <= MAX_TOP_K))
        contender = F.struct(*old_top_df.drop(*_GROUP_RACE_KEY).columns)
        partial_dfs = (
            self.store.lookup(self.TOTALS, batch_df.select(*_GROUP_KEY)),
            error_moments(batch_df, _GROUP_KEY),
            _sum_hits(new_top_df, +1),
            _sum_hits(old_top_df, -1),
        )
        return {
            self.RACES: new_top_df.groupBy(*_GROUP_RACE_KEY).agg(
                F.collect_list(contender).alias("contenders")
            ),
            self.TOTALS: _merge_partial_aggregates(stack(partial_dfs)),
        }

    def result(self) -> DataFrame:
        totals_df = self.store.read(self.TOTALS)
        return totals_df.select(
            *_GROUP_KEY,
            "n_rows",
            "n_events",
            *metrics_from_moments(),
            *rates_from_hits(),
        )


def _sum_hits(contenders_df: DataFrame, sign: int) -> DataFrame:
    signed_sums = (F.expr(f"{sign} * sum({name}) AS {name}") for name in HIT_COLUMNS)
    grouped_hits = race_hits(contenders_df, _GROUP_KEY).groupBy(*_GROUP_KEY)
    return grouped_hits.agg(F.expr(f"{sign} * count(*) AS n_events"), *signed_sums)


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge up to four partial aggregates per group, recentering deviations on the pooled mean."""
    window = Window.partitionBy(*_GROUP_KEY)
    pooled_mean = F.expr("sum(n_rows * mean_finish)").over(window) / F.sum(
        "n_rows"
    ).over(window)
    squared_deviation = F.expr(
        "squared_deviation + n_rows * pow(mean_finish - mean, 2)"
    )
    additive_cols = (*_COUNT_COLUMNS, "absolute_error", "squared_error")
    return (
        partials_df.withColumn("mean", pooled_mean)
        .groupBy(*_GROUP_KEY)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in additive_cols),
            F.expr("max(mean) AS mean_finish"),
            F.sum(squared_deviation).alias("squared_deviation"),
            F.expr("min(best_finish) AS best_finish"),
            F.expr("max(worst_finish) AS worst_finish"),
        )
    )
