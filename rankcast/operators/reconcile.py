"""Reconcile schema drift by mapping raw headers to canonical fields.

A raw row has a ``kind``, a ``headers`` array and a ``cells`` array. Many rows share the same
headers, called a layout. Headers are resolved once per layout and cells are selected by index,
which avoids exploding and regrouping the rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.functions.headers import flatten_header, path_name
from rankcast.functions.text import null_if_missing
from rankcast.operators.exports import accepted_records, file_columns, header_origins
from rankcast.schemas import ALL_FIELDS, ENTRY_KEY, KINDS, RACE_KEY, TABLE_SCHEMAS
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize

HeaderAliases = Mapping[str, Mapping[str, Sequence[str]]]


def alias_table(
    spark: SparkSession, header_aliases: HeaderAliases = racing.HEADER_ALIASES
) -> DataFrame:
    """Flatten header aliases into a lookup table of ``spelling``, ``kind`` and ``field``."""
    alias_rows = [
        (spelling, kind, field)
        for kind, fields in header_aliases.items()
        for field, spellings in fields.items()
        for spelling in spellings
    ]
    return create_local_df(spark, alias_rows, TABLE_SCHEMAS["header_aliases"])


def with_field(df: DataFrame, aliases: DataFrame, name_col: str) -> DataFrame:
    """Add the canonical ``field`` for each row's kind and ``name_col``; null if unmatched."""
    lookup = aliases.selectExpr("kind", f"spelling AS {name_col}", "field")
    return df.join(lookup, ["kind", name_col], "left")


def layout_columns(raw: DataFrame) -> DataFrame:
    """Explode each distinct scraped layout into ``index``, ``header`` and flattened ``name``."""
    layouts = raw.select("kind", "headers").distinct()
    columns = layouts.select("*", F.posexplode("headers").alias("index", "header"))
    return columns.withColumn("name", flatten_header(F.col("header")))


def with_sources(
    raw: DataFrame,
    columns: DataFrame,
    aliases: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    precedence: str = "index",
) -> DataFrame:
    """Add ``sources``: the indices of each field's non-null cells, in priority order.

    ``columns`` names each ``index`` of each layout. Columns that map to the same field are sorted
    by ascending ``precedence``, then by index. Missing-value tokens in ``cells`` become null.
    """
    sort_key = f"struct({precedence} AS precedence, index)"
    source_indices = (
        F.expr(
            f"sort_array(collect_list(if(field = '{field}', {sort_key}, NULL))).index AS {field}"
        )
        for field in fields
    )
    layouts = with_field(columns, aliases, "name").groupBy("kind", "headers")
    field_mappings = materialize(
        layouts.agg(F.struct(*source_indices).alias("sources"))
    )
    non_null_indices = (
        F.expr(f"filter(sources.{field}, at -> get(cells, at) IS NOT NULL) AS {field}")
        for field in fields
    )
    return (
        raw.join(field_mappings, ["kind", "headers"], "left")
        .withColumn("cells", F.transform("cells", null_if_missing))
        .withColumn("sources", F.struct(*non_null_indices))
    )


def reconcile_scraped(
    raw: DataFrame, aliases: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Map scraped rows to canonical fields, taking the leftmost non-null value for each."""
    normalized = raw.withColumns({key: null_if_missing(F.col(key)) for key in RACE_KEY})
    return _coalesce_fields(
        with_sources(normalized, layout_columns(raw), aliases, fields), fields
    )


def reconcile_extracted(
    raw: DataFrame, aliases: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Map extracted rows to canonical fields, preferring the header seen first in calendar order.

    Here ``headers`` is a JSON string of header paths, and is parsed only once per layout.
    """
    header_path = F.from_json("headers", "array<array<string>>")[F.col("index")]
    non_empty_indices = "array_compact(transform(cells, (cell, at) -> if(cell = '', NULL, at))) AS filled"
    columns = materialize(
        raw.groupBy("kind", "headers", F.expr(non_empty_indices))
        .agg(F.min(F.struct(*ENTRY_KEY)).alias("entry"))
        .select("*", F.explode("filled").alias("index"))
        .groupBy("kind", "headers", "index")
        .agg(F.expr("min(entry) AS entry"))
        .withColumns({"header": header_path, "name": path_name(header_path)})
    )
    first_seen = columns.groupBy("kind", "header").agg(
        F.expr("min(struct(entry, index)) first_seen")
    )
    columns = columns.join(first_seen, ["kind", "header"])
    normalized = raw.withColumn("season", F.expr("string(season)"))
    return _coalesce_fields(
        with_sources(normalized, columns, aliases, fields, "first_seen"), fields
    )


def reconcile_exported(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map CSV records to canonical fields, preferring the header seen first across the files.

    Season and event are resolved like any other field, since exports store them as columns.
    """
    provenance_by_kind = dict.fromkeys(KINDS, racing.PROVENANCE_ALIASES)
    provenance_aliases = alias_table(aliases.sparkSession, provenance_by_kind)
    aliases = aliases.join(
        provenance_aliases, ["kind", "spelling"], "anti"
    ).unionByName(provenance_aliases)
    columns = (
        file_columns(records)
        .drop("file_id")
        .distinct()
        .join(header_origins(records), ["kind", "header"])
        .withColumn("name", flatten_header(F.col("header")))
    )
    accepted = accepted_records(records)
    fields = (*RACE_KEY, *ALL_FIELDS)
    return _coalesce_fields(
        with_sources(accepted, columns, aliases, fields, "first_seen"), fields
    )


def _coalesce_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_exprs = (
        f"get(cells, get(sources.{field}, 0)) AS {field}" for field in fields
    )
    return df.selectExpr("*", *field_exprs).drop("headers", "cells", "sources")
