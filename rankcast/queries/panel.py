"""Queries on the clean qualifying and race tables: joins, data quality checks and numeric parsing."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import measures, name_groups, panel
from rankcast.operators.joins import union_by_kind
from rankcast.operators.timeline import index_timeline, number_races, with_event_seq
from rankcast.plans.review import review_races
from rankcast.queries import inputs
from rankcast.schemas import PAIR_KEY, RESULT_KEY
from rankcast.sources.tables import read_table
from rankcast.sources.workspace import materialize, scratch_path

_LAP_SECONDS = ("q1_s", "q2_s", "q3_s")


def join_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join qualifying and race rows on season, event and entrant, leaving values unchanged."""
    return panel.join_sessions(**inputs.results(spark, data_dir))


def unmatched_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results the join drops, noting whether the race or only the entrant is missing."""
    return panel.unmatched_results(**inputs.results(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate join keys, which cause the join to fan out."""
    return panel.duplicate_keys(**inputs.results(spark, data_dir))


def audit_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position, points and grid conflicts per race; write suspect races to a review table."""
    return review_races(
        **inputs.results(spark, data_dir), folder=scratch_path(spark, "audit")
    )


def entrant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map entrant name variants that prevent rows from joining to their canonical name."""
    return name_groups.entrant_name_groups(**inputs.results(spark, data_dir))


def recovered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that fail to join only because of name variants, under the canonical name."""
    return name_groups.recovered_pairs(**inputs.results(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse position, grid and points as numbers; retirements and invalid values become null."""
    results_df = union_by_kind(inputs.results(spark, data_dir))
    return measures.coerce_numbers(
        results_df.select("kind", "src_order", *measures.NUMBER_FIELDS)
    )


def lap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three qualifying lap times to seconds."""
    lap_times_df = measures.with_lap_seconds(
        read_table(spark, data_dir, "quali_results")
    )
    return lap_times_df.select("src_order", *_LAP_SECONDS)


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable numbers and lap times, to help distinguish retirements from typos."""
    return measures.unparsed_values(inputs.results(spark, data_dir))


def quali_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features available after qualifying, whether or not the race has been run."""
    features_df = measures.quali_features(read_table(spark, data_dir, "quali_results"))
    return features_df.drop(*RESULT_KEY, "team")


def event_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each race in the panel a sequence number, ordered by season and event name."""
    return number_races(inputs.panel(spark, data_dir))


def timeline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel row a global index, ordered by race, entrant and source order."""
    keys_df = materialize(inputs.panel(spark, data_dir).select(*PAIR_KEY, *RESULT_KEY))
    indexed_df = with_event_seq(index_timeline(keys_df).rows, keys_df)
    return indexed_df.select(*PAIR_KEY, *RESULT_KEY, "event_seq", "row_idx")


def approx_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's race row count and approximate distinct race, entrant and team counts."""
    return panel.season_profile(read_table(spark, data_dir, "race_results"))
