"""The labelled feature table that tuning and forecasting share, and its encoding as model input."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rankcast.operators.form import (
    FORM_COLUMNS,
    PREVIOUS_COLUMNS,
    with_bleeding_form,
    with_form,
)
from rankcast.operators.medians import exact_medians, impute
from rankcast.operators.ordered import number_rows
from rankcast.operators.timeline import HAS_RACE_KEY, with_event_seq
from rankcast.racing import MISSING_TIME_SENTINEL
from rankcast.schemas import PAIR_KEY, RESULT_KEY
from rankcast.session import run_concurrently
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize_steps

LABEL = "finish_pos"
IS_LABELLED = "finish_pos IS NOT NULL AND start_pos IS NOT NULL"
QUALI_FEATURES = (
    *("quali_pos", "start_pos", "q1_s", "q2_s", "q3_s"),
    *("grid_penalty", "gap_12", "gap_23"),
)
NUMERIC_FEATURES = (*QUALI_FEATURES, *FORM_COLUMNS)


@dataclass(frozen=True)
class FeatureLayout:
    """The positions of a model's inputs: numeric features, then one indicator per team."""

    teams: DataFrame
    n_teams: int
    numeric: tuple[str, ...] = NUMERIC_FEATURES

    @classmethod
    def fit(cls, rows: DataFrame) -> FeatureLayout:
        """Give each team of ``rows`` an indicator, in code point order."""
        teams = rows.filter("team IS NOT NULL").select("team").distinct()
        numbered, n_teams = number_rows(teams, ["team"], "team_index")
        return cls(
            numbered.selectExpr("team", "int(team_index) AS team_index"), n_teams
        )

    @property
    def width(self) -> int:
        return len(self.numeric) + self.n_teams

    def with_team_index(self, rows: DataFrame) -> DataFrame:
        """Add the ``team_index`` of the indicator that is set; null for a null or unknown team."""
        return rows.join(self.teams, "team", "left")

    def numbers(self) -> Column:
        """The numeric features as a list. Trees take no nulls, so these become the sentinel."""
        values = ", ".join(
            f"coalesce({name}, {MISSING_TIME_SENTINEL}D)" for name in self.numeric
        )
        return F.expr(f"array({values})")

    def with_vector(self, rows: DataFrame, name: str) -> DataFrame:
        """Add all inputs as a sparse MLlib vector, to rows that have their ``team_index``."""
        n_numeric = len(self.numeric)
        indices = (
            f"array_append(sequence(0, {n_numeric - 1}), {n_numeric} + team_index)"
        )
        sparse = F.struct(
            F.expr("0Y AS type"),
            F.lit(self.width).alias("size"),
            F.expr(f"array_compact({indices}) AS indices"),
            self._values().alias("values"),
        )
        # SQL has no cast to a vector, but can read one from the JSON of its fields.
        as_vector = StructType([StructField(name, VectorUDT())])
        parsed = F.from_json(F.to_json(F.struct(sparse.alias(name))), as_vector)
        return rows.withColumn(name, parsed[name])

    def each_input(self, rows: DataFrame) -> DataFrame:
        """The vector in sparse form: a row for each numeric feature and for the indicator set."""
        n_numeric = len(self.numeric)
        index = (
            f"if(feature_index < {n_numeric}, feature_index, {n_numeric} + team_index)"
        )
        return (
            self.with_team_index(rows)
            .select(
                "*",
                F.posexplode(self._values()).alias("feature_index", "feature_value"),
            )
            .withColumn("feature_index", F.expr(index))
        )

    def names(self) -> DataFrame:
        """The ``feature_name`` at each ``feature_index``."""
        schema = "feature_index int, feature_name string"
        numeric = create_local_df(
            self.teams.sparkSession, enumerate(self.numeric), schema
        )
        index = F.col("team_index") + len(self.numeric)
        return numeric.union(self.teams.select(index, indicator_name(F.col("team"))))

    def _values(self) -> Column:
        return F.concat(
            self.numbers(), F.expr("array_repeat(1D, int(team_index IS NOT NULL))")
        )


def indicator_name(team: Column) -> Column:
    """The name of a team's indicator, less the characters that some model formats reject."""
    return F.concat(F.lit("team_"), F.translate(team, "[]<", "___"))


@dataclass(frozen=True)
class Features:
    """Every panel row with its features, and what is fitted on them when first asked for.

    Rows that cannot be learned from, such as retirements, still shape form, medians and teams.
    With ``fit_before``, medians and teams come from earlier seasons alone, so that nothing about a
    held-out season reaches the training rows.
    """

    panel: DataFrame
    fit_before: int | None = None

    @classmethod
    def build(
        cls, panel: DataFrame, fit_before: int | None = None, bleed: bool = False
    ) -> Features:
        """Add form to a numeric panel; ``bleed`` selects ``with_bleeding_form``."""
        form = with_bleeding_form if bleed else with_form
        formed = materialize_steps(
            panel.sparkSession, lambda: form(panel).drop(*PREVIOUS_COLUMNS)
        )
        return cls(formed, fit_before)

    def fitted(self) -> Features:
        """These features with medians and teams fitted now, side by side, for models to share."""
        run_concurrently(
            self.panel.sparkSession, partial(getattr, self), ("medians", "layout")
        )
        return self

    @cached_property
    def medians(self) -> dict[str, float]:
        return exact_medians(self._fitting_rows, FORM_COLUMNS)

    @cached_property
    def layout(self) -> FeatureLayout:
        return FeatureLayout.fit(self._fitting_rows)

    @cached_property
    def labelled(self) -> DataFrame:
        """The rows with a starting and a finishing place, missing form filled by its median."""
        return impute(self.panel.filter(IS_LABELLED), self.medians).drop(
            "n_imputed", "points"
        )

    def table(self) -> DataFrame:
        """The labelled rows as they are handed to others, each race numbered by ``event_seq``."""
        rows = with_event_seq(self.labelled, self.panel)
        return rows.select(
            *PAIR_KEY, *RESULT_KEY, "team", "event_seq", *NUMERIC_FEATURES, LABEL
        )

    @property
    def _fitting_rows(self) -> DataFrame:
        if self.fit_before is None:
            return self.panel
        return self.panel.filter(f"{HAS_RACE_KEY} AND season < {self.fit_before}")
