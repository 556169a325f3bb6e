"""Queries that read an input table as a stream and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.queries import inputs
from rankcast.schemas import QUALI, RACE
from rankcast.sources.tables import read_stream, table_path
from rankcast.sources.workspace import scratch_path
from rankcast.streaming.cleaning import IncrementalCleaning
from rankcast.streaming.fetches import FetchHealth, IncrementalExtraction
from rankcast.streaming.results import LiveForm, LivePanel
from rankcast.streaming.scores import LiveScores


def stream_extract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extract raw race and qualifying cells from a stream of page fetches."""
    job = IncrementalExtraction(
        inputs.calendar_entries(spark, data_dir), scratch_path(spark, "extraction")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "event_pages"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts of failed, empty and usable fetches."""
    job = FetchHealth(spark, scratch_path(spark, "fetch_health"))
    return job.catch_up(_read_table_stream(spark, data_dir, "event_pages"))


def stream_clean_quali(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean qualifying table from a stream of scraped rows."""
    job = IncrementalCleaning(
        inputs.aliases(spark, data_dir), QUALI, scratch_path(spark, "clean_quali")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "raw_quali"))


def stream_clean_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean race table from a stream of scraped rows."""
    job = IncrementalCleaning(
        inputs.aliases(spark, data_dir), RACE, scratch_path(spark, "clean_race")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "raw_race"))


def stream_join_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the panel from the qualifying and race result streams."""
    quali_df, race_df = (
        _read_table_stream(spark, data_dir, name)
        for name in ("quali_results", "race_results")
    )
    return LivePanel(spark, scratch_path(spark, "panel")).catch_up(
        LivePanel.source(quali_df, race_df)
    )


def stream_current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each entrant's form for the next race from a stream of race results."""
    job = LiveForm(spark, scratch_path(spark, "form"))
    return job.catch_up(_read_table_stream(spark, data_dir, "race_results"))


def stream_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each forecaster's error and ranking metrics from a stream of forecasts."""
    job = LiveScores(spark, scratch_path(spark, "scores"))
    return job.catch_up(_read_table_stream(spark, data_dir, "past_forecasts"))


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name)
