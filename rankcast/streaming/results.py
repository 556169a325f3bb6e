"""Incremental jobs that consume the streams of clean race and qualifying results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.numbers import mean_ignoring_nulls
from rankcast.operators.joins import union_by_kind
from rankcast.operators.measures import coerce_numbers
from rankcast.operators.ordered import last_n_per_group
from rankcast.operators.panel import PANEL_FIELDS, join_sessions
from rankcast.racing import FORM_LENGTH
from rankcast.schemas import (
    FIELDS,
    KINDS,
    QUALI,
    RACE,
    RACE_KEY,
    RESULT_KEY,
    clean_schema,
)
from rankcast.streaming.job import IncrementalJob
from rankcast.streaming.store import TableSpec

_HAS_KEY = " AND ".join(f"{key_col} IS NOT NULL" for key_col in RESULT_KEY)


class LivePanel(IncrementalJob):
    """Join the two result streams into the panel. Either side may arrive first, with any delay.

    Each batch joins its qualifying rows to all race rows, and its race rows to the previously
    stored qualifying rows, so every pair is emitted exactly once.
    """

    SIDES = {
        kind: TableSpec(kind, clean_schema(kind), key=(), looked_up_by=RACE_KEY)
        for kind in KINDS
    }
    PAIRS = TableSpec(
        "panel",
        "quali_order bigint, race_order bigint, season int, "
        + ", ".join(f"{name} string" for name in ("event", "entrant", *PANEL_FIELDS)),
        key=(),
        looked_up_by=RACE_KEY,
    )

    @staticmethod
    def source(quali_df: DataFrame, race_df: DataFrame) -> DataFrame:
        """Union the qualifying and race streams into this job's input stream."""
        return union_by_kind({QUALI: quali_df, RACE: race_df})

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        quali_df, race_df = (
            batch_df.filter(f"kind = '{kind}'").select(
                "src_order", *RACE_KEY, *FIELDS[kind]
            )
            for kind in (QUALI, RACE)
        )
        stored_race_df = self.store.lookup(
            self.SIDES[RACE], quali_df.select(*RESULT_KEY)
        )
        stored_quali_df = self.store.lookup(
            self.SIDES[QUALI], race_df.select(*RESULT_KEY)
        )
        pairs_df = join_sessions(quali_df, race_df.unionByName(stored_race_df))
        pairs_df = pairs_df.union(join_sessions(stored_quali_df, race_df))
        return {
            self.SIDES[QUALI]: quali_df,
            self.SIDES[RACE]: race_df,
            self.PAIRS: pairs_df,
        }

    def result(self) -> DataFrame:
        return self.store.read(self.PAIRS)


class LiveForm(IncrementalJob):
    """Maintain each entrant's form for the next race, storing a row count and recent results."""

    ENTRANTS = TableSpec(
        "entrants",
        "entrant string, n_rows bigint, recent array<struct<"
        "season: int, event: string, src_order: bigint, pos: double, points: double>>",
        key=("entrant",),
        looked_up_by=("entrant",),
    )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        results_df = batch_df.filter(_HAS_KEY).select(
            "src_order", *RESULT_KEY, "pos", "points"
        )
        return coerce_numbers(results_df, ("pos", "points"))

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        stored_df = self.store.lookup(self.ENTRANTS, batch_df.select("entrant"))
        counts_df = batch_df.selectExpr("entrant", "1L AS n_rows").union(
            stored_df.drop("recent")
        )
        counts_df = counts_df.groupBy("entrant").agg(F.expr("sum(n_rows) AS n_rows"))
        order_by = (*RACE_KEY, "src_order")
        results_df = batch_df.unionByName(
            stored_df.select("entrant", F.inline("recent"))
        )
        recent_df = (
            last_n_per_group(results_df, ["entrant"], order_by, FORM_LENGTH)
            .groupBy("entrant")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*order_by, "pos", "points"))
                ).alias("recent")
            )
        )
        return {self.ENTRANTS: counts_df.join(recent_df, "entrant")}

    def result(self) -> DataFrame:
        def average_recent(field: str) -> Column:
            return mean_ignoring_nulls(
                [f"get(recent, {i}).{field}" for i in range(FORM_LENGTH)]
            )

        return self.store.read(self.ENTRANTS).select(
            "entrant",
            "n_rows",
            F.expr("element_at(recent, -1).season AS last_season"),
            F.expr("element_at(recent, -1).event AS last_event"),
            average_recent("pos").alias("form_finish"),
            average_recent("points").alias("form_points"),
        )


class CurrentResults(IncrementalJob):
    """Upsert race results by season, event and entrant, keeping the highest ``src_order``.

    Rows with a null in any key column are written to a quarantine table.
    """

    CURRENT = TableSpec(
        "current", clean_schema(RACE), key=RESULT_KEY, looked_up_by=RACE_KEY
    )
    QUARANTINE = TableSpec(
        "quarantine", clean_schema(RACE), ("src_order",), ("src_order",)
    )

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        valid_df = batch_df.filter(_HAS_KEY)
        stored_df = self.store.lookup(self.CURRENT, valid_df.select(*RESULT_KEY))
        stored_df = stored_df.selectExpr(*RESULT_KEY, "src_order AS stored_order")
        updates_df = (
            last_n_per_group(valid_df, RESULT_KEY, ["src_order"], 1)
            .join(stored_df, list(RESULT_KEY), "left")
            .filter("stored_order IS NULL OR src_order > stored_order")
        )
        return {
            self.CURRENT: updates_df,
            self.QUARANTINE: batch_df.filter(f"NOT ({_HAS_KEY})"),
        }

    def result(self) -> DataFrame:
        return self.store.read(self.CURRENT)

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null key column."""
        return self.store.read(self.QUARANTINE)
