"""Audit job that flags races with inconsistent data and exports their rows for manual review."""

from pyspark.sql import DataFrame

from rankcast.operators.audit import audit_races, suspect_results
from rankcast.operators.joins import probably_among
from rankcast.plans.reports import publish
from rankcast.sources.csv_files import write_csv


def review_races(quali: DataFrame, race: DataFrame, folder: str) -> DataFrame:
    """Write and return the ``race_audit``, and write the results of suspect races to ``review``."""
    audit = publish(audit_races(quali, race), folder, "race_audit")
    # Drop most non-suspect rows before the join. Cast season because hashes depend on the type.
    candidates = probably_among(race, audit.filter("suspect"), "bigint(season), event")
    write_csv(suspect_results(candidates, audit), f"{folder}/review")
    return audit
