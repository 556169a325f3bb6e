"""Queries on CSV files: raw scraper exports and the clean tables exported for downstream stages."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.exports import (
    RECORD_KEY,
    read_records,
    record_cells,
    rejected_records,
)
from rankcast.operators.joins import union_by_kind
from rankcast.plans.clean import (
    report_rejected_records,
    write_clean_exports,
    write_unioned_exports,
)
from rankcast.queries import inputs
from rankcast.schemas import ALL_FIELDS, KINDS, RACE_KEY, clean_schema
from rankcast.session import run_concurrently
from rankcast.sources.csv_files import read_csv, write_csv
from rankcast.sources.tables import read_table, repartition_if_small
from rankcast.sources.workspace import scratch_path


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported value as a string with its source header, and report rejected records."""
    records_df = _load_export_records(spark, data_dir)
    return record_cells(
        report_rejected_records(records_df, scratch_path(spark, "exports"))
    )


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported records that cannot be parsed, with the rejection reason."""
    return rejected_records(_load_export_records(spark, data_dir))


def union_drifting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of each kind's files as one wide table and describe its merged schema."""
    records_df = _load_export_records(spark, data_dir)
    return write_unioned_exports(records_df, scratch_path(spark, "exports"))


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean qualifying and race tables built from all exported files."""
    records_df = _load_export_records(spark, data_dir)
    output_dir = scratch_path(spark, "exports")
    cleaned_df = write_clean_exports(
        records_df, inputs.aliases(spark, data_dir), output_dir
    )
    return cleaned_df.select(*RECORD_KEY, "kind", *RACE_KEY, *ALL_FIELDS)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both clean tables to CSV and reload them with their schemas, as downstream stages do."""
    tables = inputs.results(spark, data_dir)
    output_dir = scratch_path(spark, "clean")
    run_concurrently(
        spark, lambda kind: write_csv(tables[kind], f"{output_dir}/{kind}"), KINDS
    )
    reloaded = {
        kind: read_csv(spark, f"{output_dir}/{kind}", clean_schema(kind))
        for kind in KINDS
    }
    return union_by_kind(reloaded).select("kind", "src_order", *RACE_KEY, *ALL_FIELDS)


def _load_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(
        repartition_if_small(read_table(spark, data_dir, "raw_exports"))
    )
