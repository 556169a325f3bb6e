"""Suggest field mappings for headers that are missing from the alias table.

Each pair of unknown header and candidate field is scored on three signals, each between 0 and 1:

* ``text_similarity``: how closely the header matches a known alias of the field;
* ``cell_similarity``: how closely its cell values and their formats match those of the field;
* ``vacancy``: the share of rows with this header that have no column mapped to the field. This
  distinguishes a renamed car number column from a pit stop column, which has similar values but
  appears alongside the car number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.headers import flatten_header
from rankcast.functions.text import null_if_missing, text_shape
from rankcast.operators.joins import join_null_safe
from rankcast.operators.ordered import last_n_per_group
from rankcast.operators.reconcile import with_field
from rankcast.sources.workspace import materialize

MIN_SCORE = 0.5

_CANDIDATE_KEY = ["kind", "header", "field"]
# Either similarity alone can yield a match, but zero vacancy keeps the score below MIN_SCORE.
_SCORE_EXPR = (
    "(1 - (1 - text_similarity) * (1 - cell_similarity)) * (0.4 + 0.6 * vacancy)"
)


def suggest_aliases(
    raw_df: DataFrame, aliases_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best-matching field and its scores for each kind and unknown flattened header.

    ``suggested_field`` equals ``closest_field`` if the score is at least ``min_score``, else null.
    """
    layouts_df = raw_df.groupBy("kind", "headers").agg(F.expr("count(*) AS n_rows"))
    columns_df = layouts_df.select(
        "*", F.posexplode("headers").alias("index", "header")
    )
    columns_df = columns_df.withColumn("header", flatten_header(F.col("header")))
    layouts_df = materialize(
        with_field(columns_df.filter("header IS NOT NULL"), aliases_df, "header")
        .groupBy("kind", "headers", "n_rows")
        .agg(F.expr("collect_list(struct(index, header, field)) AS columns"))
    )
    scored_df = (
        _field_vacancy(layouts_df, aliases_df)
        .join(_text_similarity(layouts_df, aliases_df), ["header", "field"], "left")
        .join(_cell_similarity(raw_df, layouts_df), _CANDIDATE_KEY, "left")
        .fillna(0.0, ["text_similarity", "cell_similarity"])
        .selectExpr("*", f"round({_SCORE_EXPR}, 6) AS score")
    )
    return last_n_per_group(
        scored_df, ["kind", "header"], ["score", "field"], 1
    ).selectExpr(
        "kind",
        "header",
        "n_rows",
        f"if(score >= {min_score}, field, NULL) AS suggested_field",
        "field AS closest_field",
        "score",
        "round(text_similarity, 6) AS text_similarity",
        "round(cell_similarity, 6) AS cell_similarity",
        "vacancy",
    )


def _unknown_headers(layouts_df: DataFrame) -> DataFrame:
    unknown_expr = "array_distinct(filter(columns, c -> c.field IS NULL).header)"
    return layouts_df.selectExpr(
        "kind", "n_rows", "columns.field taken", f"explode({unknown_expr}) header"
    )


def _field_vacancy(layouts_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Compute ``vacancy`` per unknown header and field. Each kind has a small, fixed field set."""
    fields_df = aliases_df.groupBy("kind").agg(F.collect_set("field").alias("fields"))
    return (
        _unknown_headers(layouts_df)
        .join(fields_df, "kind", "left")
        .select("*", F.explode_outer("fields").alias("field"))
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            F.expr(
                "sum(if(array_contains(taken, field), 0, n_rows)) / sum(n_rows) AS vacancy"
            ),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )


def _text_similarity(layouts_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Compute character-bigram Jaccard similarity to each field's closest alias, of either kind."""

    def explode_bigrams(df: DataFrame, column: str) -> DataFrame:
        bigrams_df = df.distinct().withColumn("pairs", _char_bigrams(F.col(column)))
        return bigrams_df.selectExpr(
            *df.columns, f"size(pairs) n_{column}", "explode(pairs) pair"
        )

    return (
        explode_bigrams(_unknown_headers(layouts_df).select("header"), "header")
        .join(
            explode_bigrams(aliases_df.select("spelling", "field"), "spelling"), "pair"
        )
        .groupBy("header", "field", "spelling", "n_header", "n_spelling")
        .count()
        .groupBy("header", "field")
        .agg(F.expr("max(count / (n_header + n_spelling - count)) AS text_similarity"))
    )


def _char_bigrams(text: Column) -> Column:
    normalized = F.concat(
        F.lit("^"), F.regexp_replace(F.lower(text), r"[^\p{L}\d]", ""), F.lit("$")
    )
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit("(?=(..))")))


def _cell_similarity(raw_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Average the Bhattacharyya coefficients of the cell value and text shape distributions."""
    column_key = ["kind", "header", "field"]
    value_counts_df = (
        raw_df.join(layouts_df, ["kind", "headers"])
        .select("kind", "cells", F.inline("columns"))
        .withColumn("header", F.expr("if(field IS NULL, header, NULL)"))
        .groupBy(
            *column_key, null_if_missing(F.expr("get(cells, index)")).alias("value")
        )
        .count()
        .filter("value IS NOT NULL")
    )
    token_counts_df = materialize(
        value_counts_df.withColumn("shape", text_shape(F.col("value")))
        .unpivot([*column_key, "count"], ["value", "shape"], "view", "token")
        .groupBy(*column_key, "view", "token")
        .agg(F.expr("sum(count) AS count"))
    )
    shares_df = _with_shares(token_counts_df, [*column_key, "view"])
    mapped_df = (
        shares_df.filter("field IS NOT NULL")
        .drop("header")
        .withColumnRenamed("share", "usual")
    )
    return (
        shares_df.filter("field IS NULL")
        .drop("field")
        .join(mapped_df, ["kind", "view", "token"])
        .groupBy(*_CANDIDATE_KEY)
        .agg(F.expr("sum(sqrt(share * usual)) / 2 AS cell_similarity"))
    )


def _with_shares(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals_df = counts_df.groupBy(*keys).agg(F.expr("sum(count) AS total"))
    return join_null_safe(counts_df, totals_df, keys).selectExpr(
        *keys, "token", "count / total AS share"
    )
