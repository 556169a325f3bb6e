"""Audit reports on header variants and the values discarded during header reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.headers import flatten_header, path_name
from rankcast.operators.reconcile import layout_columns, with_field, with_sources
from rankcast.schemas import ALL_FIELDS, ENTRY_KEY


def resolve_headers(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each raw header's flattened name, mapped field, row count and first source row."""
    layouts = raw.groupBy("kind", "headers").agg(
        F.expr("count(*) AS n_rows"), F.expr("min(src_order) AS src_order")
    )
    headers = (
        layouts.selectExpr(
            "*", "explode(array_distinct(array_compact(headers))) AS header"
        )
        .groupBy("kind", "header")
        .agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("min(src_order) AS first_src_order")
        )
        .withColumn("flat_name", flatten_header(F.col("header")))
    )
    return with_field(headers, aliases, "flat_name").select(
        "kind", "header", "flat_name", "field", "n_rows", "first_src_order"
    )


def synonym_conflicts(
    raw: DataFrame, aliases: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Report alias column conflicts per row and field, with the kept and first discarded values."""
    stack_args = ", ".join(f"'{field}', sources.{field}" for field in fields)
    return (
        with_sources(raw, layout_columns(raw), aliases, fields)
        .selectExpr("*", f"stack({len(fields)}, {stack_args}) AS (field, places)")
        .filter("size(places) > 1")
        .selectExpr(
            "*", "get(filter(places, at -> cells[at] != cells[places[0]]), 0) AS lost"
        )
        .filter("lost IS NOT NULL")
        .selectExpr(
            "kind",
            "src_order",
            "field",
            "size(array_distinct(transform(places, at -> cells[at]))) AS n_values",
            "headers[places[0]] AS kept_header",
            "cells[places[0]] AS kept_value",
            "headers[lost] AS lost_header",
            "cells[lost] AS lost_value",
        )
    )


def header_drift(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the mapped field, usage counts and season range of each extracted header."""
    header = path_name(F.col("header_path")).alias("header")
    usage = (
        cells.groupBy("kind", header, *ENTRY_KEY, "season")
        .count()
        .groupBy("kind", "header")
        .agg(
            F.expr("count(*) AS n_entries"),
            F.expr("sum(count) AS n_cells"),
            F.expr("min(season) AS first_season"),
            F.expr("max(season) AS last_season"),
        )
    )
    return with_field(usage, aliases, "header").select(
        "kind", "header", "field", "n_entries", "n_cells", "first_season", "last_season"
    )
