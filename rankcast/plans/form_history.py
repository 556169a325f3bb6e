"""A persisted form table, loaded incrementally one season at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.errors import MissingInputError, RankcastError
from rankcast.operators.form import FORM_COLUMNS, MEASURES, with_form
from rankcast.operators.ordered import last_n_per_group
from rankcast.operators.timeline import HAS_RACE_KEY
from rankcast.racing import FORM_LENGTH
from rankcast.schemas import PAIR_KEY, RACE_KEY, RESULT_KEY
from rankcast.sources.ledger import CommitLog
from rankcast.sources.workspace import materialize

_RESULT_COLUMNS = (*PAIR_KEY, *RESULT_KEY, *MEASURES.values())
_ORDER = (*RACE_KEY, *PAIR_KEY)
_SCHEMA = ", ".join(
    ["season int, event string, entrant string, load string"]
    + [f"{name} double" for name in (*MEASURES.values(), *FORM_COLUMNS)]
)


class FormHistory:
    """Results and their form features, stored as Parquet partitioned by season and load ID.

    Only committed loads are read, so an interrupted load can safely be retried.
    ``order_types`` gives the data types of the panel's ``quali_order`` and ``race_order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order_types: Sequence[str] = ("bigint", "bigint"),
    ):
        self._spark, self._folder = spark, folder
        order_fields = map(" ".join, zip(PAIR_KEY, order_types, strict=True))
        self._schema = ", ".join([*order_fields, _SCHEMA])
        self._loads = CommitLog(spark, folder)

    @property
    def last_season(self) -> int:
        """The high-water mark: the season through which the table is complete."""
        if self._loads.last is None:
            raise MissingInputError(
                f"Missing input: no form table was created in {self._folder}"
            )
        return self._loads.last

    def read(self) -> DataFrame:
        """Return all rows from committed loads."""
        is_committed = F.col("load").isin(*self._loads.names.values())
        stored = self._spark.read.schema(self._schema).parquet(self._folder)
        return stored.filter(is_committed).select(*_RESULT_COLUMNS, *FORM_COLUMNS)

    def create(self, panel: DataFrame, before: int) -> None:
        """Backfill seasons earlier than ``before`` in one load, unless the table already exists."""
        if self._loads.last is None:
            self._store(
                _compute_form(panel.filter(f"{HAS_RACE_KEY} AND season < {before}")),
                before - 1,
            )

    def add_season(self, panel: DataFrame, season: int) -> None:
        """Append one season of ``panel``; do nothing if that season is already loaded.

        The lookback uses only the last ``FORM_LENGTH`` stored rows per entrant in the new season.
        """
        if season <= self.last_season:
            if season in self._loads.names or season < min(self._loads.names):
                return
            raise RankcastError(
                f"Cannot add {season}: the form of later seasons is stored already"
            )
        results = panel.filter(f"{HAS_RACE_KEY} AND season = {season}").select(
            *_RESULT_COLUMNS
        )
        entrants = materialize(results.select("entrant").distinct())
        history = self.read().select(*_RESULT_COLUMNS).join(entrants, "entrant", "semi")
        lookback = last_n_per_group(history, ["entrant"], _ORDER, FORM_LENGTH).drop(
            "age"
        )
        self._store(
            _compute_form(results.unionByName(lookback)).filter(f"season = {season}"),
            season,
        )

    def catch_up(self, panel: DataFrame) -> None:
        """Append every season of ``panel`` after ``last_season``, in ascending order."""
        while True:
            pending = panel.filter(f"{HAS_RACE_KEY} AND season > {self.last_season}")
            (season,) = pending.agg(F.min("season")).first()
            if season is None:
                return
            self.add_season(panel, season)

    def _store(self, form_df: DataFrame, end_season: int) -> None:
        with self._loads.attempt(end_season) as load_id:
            df = form_df.withColumn("load", F.lit(load_id))
            df.write.partitionBy("season", "load").parquet(self._folder, mode="append")


def _compute_form(results: DataFrame) -> DataFrame:
    return with_form(results.select(*_RESULT_COLUMNS), _ORDER).select(
        *_RESULT_COLUMNS, *FORM_COLUMNS
    )
