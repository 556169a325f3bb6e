"""Cleaning jobs that convert raw rows from any source into canonical CSV tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rankcast.operators.cleaning import clean, clean_scraped
from rankcast.operators.exports import RECORD_KEY, describe_union, rejected_records
from rankcast.operators.joins import union_by_kind
from rankcast.operators.reconcile import reconcile_exported, reconcile_extracted
from rankcast.plans.extract import RAW_ORDER
from rankcast.plans.reports import publish
from rankcast.plans.stacking import write_stacked
from rankcast.schemas import FIELDS, KINDS
from rankcast.session import run_concurrently
from rankcast.sources.csv_files import materialize_csv
from rankcast.sources.workspace import materialize, scratch_scope


def write_clean_scraped(
    raw: DataFrame, aliases: DataFrame, kind: str, path: str
) -> DataFrame:
    """Clean scraped rows, write them as CSV to ``path``, and return the table."""
    with scratch_scope(raw.sparkSession):
        return materialize_csv(clean_scraped(raw, aliases, kind), path)


def write_clean_extracted(
    raw: DataFrame, aliases: DataFrame, kind: str, path: str
) -> DataFrame:
    """Clean extracted rows, write them as CSV to ``path``, and return the table.

    ``raw`` is scanned twice: once to rank its headers and once to select the values.
    """
    with scratch_scope(raw.sparkSession):
        reconciled = reconcile_extracted(raw, aliases, FIELDS[kind])
        return materialize_csv(clean(materialize(reconciled), kind, RAW_ORDER), path)


def report_rejected_records(records: DataFrame, folder: str) -> DataFrame:
    """Write rejects to ``folder``; return all CSV records, materialized to avoid reparsing."""
    records = materialize(records)
    publish(rejected_records(records), folder, "rejected_records")
    return records


def write_clean_exports(
    records: DataFrame, aliases: DataFrame, folder: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Clean CSV records into ``clean_<kind>`` tables in ``folder``, and return their union."""
    reconciled = materialize(
        reconcile_exported(report_rejected_records(records, folder), aliases)
    )

    def write_table(kind: str) -> DataFrame:
        cleaned = clean(reconciled.filter(f"kind = '{kind}'"), kind, RECORD_KEY)
        return materialize_csv(cleaned, f"{folder}/clean_{kind}")

    return union_by_kind(
        dict(zip(kinds, run_concurrently(records.sparkSession, write_table, kinds)))
    )


def write_unioned_exports(
    records: DataFrame, folder: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Union CSV records into one wide ``raw_<kind>`` table per kind; return a column summary."""
    records = report_rejected_records(records, folder)

    def write_table(kind: str) -> None:
        write_stacked(records.filter(f"kind = '{kind}'"), f"{folder}/raw_{kind}")

    run_concurrently(records.sparkSession, write_table, kinds)
    return describe_union(records)
