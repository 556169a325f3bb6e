"""Queries on scraped rows: the clean tables and audit reports on the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import cleaning, header_audit
from rankcast.operators.alias_suggestions import suggest_aliases
from rankcast.operators.joins import union_by_kind
from rankcast.operators.reconcile import reconcile_scraped
from rankcast.plans.clean import write_clean_scraped
from rankcast.queries import inputs
from rankcast.schemas import KINDS, QUALI, RACE
from rankcast.sources.tables import read_table
from rankcast.sources.workspace import materialize, scratch_path


def clean_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the canonical race table after header mapping, filtering and imputation."""
    return _write_clean_table(spark, data_dir, RACE)


def clean_quali(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the canonical qualifying table, also imputing missing positions."""
    return _write_clean_table(spark, data_dir, QUALI)


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header with its flattened name and the field it maps to, if any."""
    raw = inputs.scraped_rows(spark, data_dir)
    return header_audit.resolve_headers(raw, inputs.aliases(spark, data_dir))


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely field for each unmapped header, based on its text and cell values."""
    return suggest_aliases(
        inputs.scraped_rows(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def synonym_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where coalescing columns that map to the same field discards a conflicting value."""
    raw = inputs.scraped_rows(spark, data_dir)
    return header_audit.synonym_conflicts(raw, inputs.aliases(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped rows dropped during cleaning, with the rejection reason."""
    rejected = cleaning.filter_rejected_rows(_load_reconciled(spark, data_dir))
    return rejected.select("kind", "src_order", "reason", "pos", "entrant")


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every imputed value with its imputation rule and source row."""
    valid_df = cleaning.filter_valid_rows(
        materialize(_load_reconciled(spark, data_dir, *cleaning.FILLED_FIELDS))
    )
    logs = {
        kind: cleaning.imputation_log(valid_df.filter(f"kind = '{kind}'"), kind)
        for kind in KINDS
    }
    return union_by_kind(logs).selectExpr(
        "* EXCEPT (donor)", "donor.src_order AS donor_src_order"
    )


def _write_clean_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    raw = read_table(spark, data_dir, f"raw_{kind}")
    path = scratch_path(spark, f"clean_{kind}")
    return write_clean_scraped(raw, inputs.aliases(spark, data_dir), kind, path)


def _load_reconciled(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    raw = inputs.scraped_rows(spark, data_dir)
    return reconcile_scraped(
        raw, inputs.aliases(spark, data_dir), ("pos", "entrant", *fields)
    )
