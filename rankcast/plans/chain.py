"""End-to-end pipeline from stored pages to an accuracy report, with CSV files between stages.

The stages write ``raw_<kind>``, ``clean_<kind>``, ``forecasts`` and ``report`` to the output
folder. An interrupted run resumes after its last completed stage; rerunning a completed pipeline
overwrites all outputs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.models.baselines import LabelSummary
from rankcast.models.experiments import holdout_forecasts
from rankcast.models.settings import DEFAULT_HYPERPARAMETERS, Setting
from rankcast.operators.features import LABEL, Features
from rankcast.operators.forecast_errors import ERROR_METRICS, with_rounded_prediction
from rankcast.operators.joins import union_by_kind
from rankcast.operators.panel import numeric_panel
from rankcast.operators.ranking import RATE_COLUMNS, scorecard
from rankcast.operators.splits import split_holdout
from rankcast.plans.clean import write_clean_extracted
from rankcast.plans.extract import (
    RAW_ORDER,
    RAW_ORDER_SCHEMA,
    Extraction,
    read_extracted,
)
from rankcast.plans.loading import load_aliases
from rankcast.plans.progress import RunCheckpoint
from rankcast.plans.reports import publish
from rankcast.schemas import KINDS, PAIR_KEY, QUALI, RACE, RESULT_KEY, clean_schema
from rankcast.session import run_concurrently
from rankcast.sources.csv_files import read_csv, materialize_csv
from rankcast.sources.files import StoragePath
from rankcast.sources.tables import load


@dataclass(frozen=True)
class Pipeline:
    """Paths and configuration for a run. If ``aliases`` is None, the built-in ones are used."""

    spark: SparkSession
    calendar: str
    pages: str
    aliases: str | None
    folder: str
    url_pattern: str = racing.PAGE_URL
    holdout: int = racing.HOLDOUT_SEASON
    setting: Setting = DEFAULT_HYPERPARAMETERS

    def results(self) -> DataFrame:
        """Extract and clean the qualifying and race tables, and return their union."""
        checkpoint = self._start()
        tables = self._clean_tables(checkpoint)
        checkpoint.complete()
        return union_by_kind(tables)

    def report(self) -> DataFrame:
        """Extract, clean and forecast the holdout season; return one row of accuracy metrics."""
        checkpoint = self._start()
        tables = {
            kind: df.withColumn("src_order", F.struct(*RAW_ORDER))
            for kind, df in self._clean_tables(checkpoint).items()
        }
        features = Features.build(numeric_panel(tables[QUALI], tables[RACE]))
        train, test = split_holdout(features.labelled, self.holdout)
        train_stats, test_stats = run_concurrently(
            self.spark, LabelSummary.of, (train, test)
        )
        forecasts = self._forecasts(
            checkpoint, features, bool(train_stats.n_rows and test_stats.n_rows)
        )
        report = scorecard(forecasts, tie_break=PAIR_KEY).select(
            F.lit(train_stats.n_rows).cast("long").alias("n_train"),
            F.lit(test_stats.n_rows).cast("long").alias("n_test"),
            F.lit(test.select("event").distinct().count())
            .cast("long")
            .alias("n_events"),
            F.lit(test_stats.rmse_of(train_stats.mean))
            .cast("double")
            .alias("baseline_rmse"),
            *ERROR_METRICS,
            *RATE_COLUMNS,
        )
        published = publish(report, self.folder, "report")
        checkpoint.complete()
        return published

    def _start(self) -> RunCheckpoint:
        paths = {
            "calendar": self.calendar,
            "pages": self.pages,
            "aliases": self.aliases,
        }
        fingerprints = [
            StoragePath(self.spark, path).require(input_name).fingerprint()
            for input_name, path in paths.items()
            if path
        ]
        config = repr((self.url_pattern, self.holdout, self.setting))
        return RunCheckpoint(self.spark, self.folder, [*fingerprints, config])

    def _clean_tables(self, checkpoint: RunCheckpoint) -> dict[str, DataFrame]:
        spark = self.spark
        if pending_kinds := [
            kind for kind in KINDS if checkpoint.is_due(f"raw_{kind}")
        ]:
            calendar = load(spark, self.calendar, "event_calendar")
            pages = load(spark, self.pages, "event_pages")
            extraction = Extraction(calendar, pages, pending_kinds, self.url_pattern)
            for kind in pending_kinds:
                # Write even if empty, or cleaning would read stale output from an earlier run.
                extraction.write(kind, checkpoint.path(f"raw_{kind}"))
                checkpoint.finish(f"raw_{kind}")
        aliases = load_aliases(spark, self.aliases)

        def clean_table(kind: str) -> DataFrame:
            stage = f"clean_{kind}"
            if checkpoint.is_due(stage):
                raw = read_extracted(spark, checkpoint.path(f"raw_{kind}"), kind)
                write_clean_extracted(raw, aliases, kind, checkpoint.path(stage))
                checkpoint.finish(stage)
            schema = clean_schema(kind, RAW_ORDER_SCHEMA)
            return read_csv(spark, checkpoint.path(stage), schema, verbatim=True)

        return dict(zip(KINDS, run_concurrently(spark, clean_table, KINDS)))

    def _forecasts(
        self, checkpoint: RunCheckpoint, features: Features, can_fit: bool
    ) -> DataFrame:
        empty_df = features.labelled.limit(0)
        empty_df = with_rounded_prediction(
            empty_df.selectExpr(*PAIR_KEY, *RESULT_KEY, LABEL, "0D AS predicted")
        )
        path = checkpoint.path("forecasts")
        if not checkpoint.is_due("forecasts"):
            return read_csv(self.spark, path, empty_df.schema, verbatim=True)
        scored = (
            holdout_forecasts(features, self.holdout, self.setting)
            if can_fit
            else empty_df
        )
        forecasts = materialize_csv(scored, path)
        checkpoint.finish("forecasts")
        return forecasts
