"""Filter reconciled result rows and impute their missing values.

Input rows have a fixed schema, with the season still a string. Imputation depends on source order,
so each step takes the columns that define it as ``order_by``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.functions.numbers import to_season
from rankcast.operators.joins import union_by_kind
from rankcast.operators.ordered import fill_gaps, find_hot_groups, with_row_numbers
from rankcast.operators.reconcile import reconcile_scraped
from rankcast.schemas import FIELDS, QUALI, RACE_KEY
from rankcast.sources.workspace import materialize

SOURCE_ORDER = ("src_order",)
# The filled fields rarely change for an entrant within a season, so other rows can supply them.
FILL_GROUP = ("season", "entrant")
FILLED_FIELDS = ("car_no", "team")


def rejection_reason(header_pattern: str = racing.REPEATED_HEADER_PATTERN) -> Column:
    """Return ``blank`` or ``header_echo`` (a repeated header) for invalid rows, else null."""
    is_blank = F.expr("entrant IS NULL AND pos IS NULL")
    return F.when(is_blank, "blank").when(
        F.col("entrant").rlike(header_pattern), "header_echo"
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Drop blank rows and repeated headers."""
    return df.filter(rejection_reason().isNull())


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows with a ``reason`` column."""
    return df.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def impute_missing(
    valid_df: DataFrame, kind: str, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Impute missing car numbers, teams and qualifying positions.

    Car numbers and teams are forward-filled, then backward-filled, per season and entrant.
    Positions default to the row number within the race. Rows with a null group key are not filled.
    """
    candidates_df = _with_fill_candidates(valid_df, kind, order_by)
    fields = get_repairable_fields(kind)
    imputed_df = candidates_df.withColumns(
        {name: F.coalesce(name, f"_{name}.value") for name in fields}
    )
    return imputed_df.select(*valid_df.columns)


def imputation_log(
    valid_df: DataFrame, kind: str, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return a row per value ``impute_missing`` fills, with its ``rule`` and ``donor`` sort key."""
    sort_key = f"struct({', '.join(order_by)})"

    def build_entry_expr(field: str) -> str:
        rule, donor = "'place'", "NULL"
        if field in FILLED_FIELDS:
            rule = f"if(_{field}.donor < {sort_key}, 'forward', 'backward')"
            donor = f"_{field}.donor"
        value = f"if({field} IS NULL, _{field}.value, NULL)"
        return f"struct('{field}' AS field, {value} AS new_value, {rule} AS rule, {donor} AS donor)"

    entries_expr = f"inline(array({', '.join(map(build_entry_expr, get_repairable_fields(kind)))}))"
    log_df = _with_fill_candidates(valid_df, kind, order_by).selectExpr(
        *order_by, entries_expr
    )
    return log_df.filter("new_value IS NOT NULL")


def to_clean_table(
    imputed_df: DataFrame, kind: str, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Select the clean table's columns, converting the season to an integer."""
    season = to_season("season").alias("season")
    return imputed_df.select(*order_by, season, "event", *FIELDS[kind])


def clean(
    reconciled_df: DataFrame, kind: str, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Filter and impute reconciled rows of one kind. The input is scanned more than once."""
    return to_clean_table(
        impute_missing(filter_valid_rows(reconciled_df), kind, order_by), kind, order_by
    )


def clean_scraped(raw_df: DataFrame, aliases_df: DataFrame, kind: str) -> DataFrame:
    """Reconcile and clean scraped rows of one kind."""
    reconciled_df = reconcile_scraped(
        union_by_kind({kind: raw_df}), aliases_df, FIELDS[kind]
    )
    return clean(materialize(reconciled_df.drop("kind")), kind)


def get_repairable_fields(kind: str) -> tuple[str, ...]:
    """Return the fields that ``impute_missing`` may fill."""
    return (*FILLED_FIELDS, "pos") if kind == QUALI else FILLED_FIELDS


def _with_fill_candidates(
    valid_df: DataFrame, kind: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``_<field>`` struct per imputable field, holding the ``value`` to use if it is null."""
    donor = f"struct({', '.join(order_by)}) AS donor"
    fill_values = {
        f"_{name}": F.when(
            _all_not_null(*FILL_GROUP, name),
            F.expr(f"struct({name} AS value, {donor})"),
        )
        for name in FILLED_FIELDS
    }
    if kind != QUALI:
        return fill_gaps(valid_df, FILL_GROUP, order_by, fill_values)
    hot_groups = find_hot_groups(valid_df, FILL_GROUP, RACE_KEY)
    candidates_df = fill_gaps(valid_df, FILL_GROUP, order_by, fill_values, hot_groups)
    position = F.when(_all_not_null(*RACE_KEY), F.expr("struct(string(_pos) AS value)"))
    return with_row_numbers(
        candidates_df, RACE_KEY, {"_pos": order_by}, hot_groups
    ).withColumn("_pos", position)


def _all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
