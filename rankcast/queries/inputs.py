"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.features import Features
from rankcast.operators.form import MEASURES
from rankcast.operators.joins import union_by_kind
from rankcast.operators.pages import expand_calendar
from rankcast.operators.panel import numeric_panel
from rankcast.schemas import KINDS, PAIR_KEY, QUALI, RACE, RESULT_KEY
from rankcast.sources.tables import read_table


def calendar_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event calendar, exploded by season."""
    return expand_calendar(read_table(spark, data_dir, "event_calendar"))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the header alias lookup table."""
    return read_table(spark, data_dir, "header_aliases")


def scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the scraped qualifying and race rows."""
    return union_by_kind(
        {kind: read_table(spark, data_dir, f"raw_{kind}") for kind in KINDS}
    )


def results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the clean qualifying and race tables, keyed by kind."""
    return {
        kind: read_table(spark, data_dir, f"{kind}_results") for kind in (QUALI, RACE)
    }


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric panel from the clean qualifying and race tables."""
    return numeric_panel(**results(spark, data_dir))


def form_inputs(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Select the panel's keys, form inputs and ``extra_columns``; lap times are pruned from the scan."""
    return panel(spark, data_dir).select(
        *PAIR_KEY, *RESULT_KEY, *MEASURES.values(), *extra_columns
    )


def features(spark: SparkSession, data_dir: str) -> Features:
    """Build and fit features from the clean tables, ready for encoding."""
    return Features.build(panel(spark, data_dir)).fitted()
