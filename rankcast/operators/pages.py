"""Resolve calendar entries to their stored pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.operators.html_tables import count_tables, each_table, parse_pages
from rankcast.operators.joins import probably_among
from rankcast.schemas import ENTRY_COLUMNS
from rankcast.sources.tables import parallelize_scan

SUCCEEDED = "status = 200"
# Sort order for fetches of the same URL, from oldest to newest.
FETCH_ORDER = ("fetched_at", "page_id")


def expand_calendar(
    calendar: DataFrame, url_pattern: str = racing.PAGE_URL
) -> DataFrame:
    """Explode the calendar to one row per event and season, with a ``url`` and display ``label``.

    ``url_pattern`` is formatted with the event (spaces replaced by underscores), then the season.
    """
    exploded = calendar.select("*", F.posexplode("seasons").alias("index", "season"))
    return exploded.filter("season IS NOT NULL").select(
        "calendar_pos",
        F.expr("index + 1 AS season_pos"),
        "season",
        "event",
        F.format_string(
            url_pattern, F.expr("replace(event, ' ', '_')"), "season"
        ).alias("url"),
        F.expr("replace(event, '_', ' ') AS label"),
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each ``url``, ignoring any later failures.

    Partial aggregation keeps one fetch per URL per task, so frequent polling adds no shuffle cost.
    """
    fetch = F.struct(*(name for name in pages.columns if name not in ("url", "status")))
    latest = (
        pages.filter(SUCCEEDED).groupBy("url").agg(_latest_value(fetch).alias("fetch"))
    )
    return latest.select("url", "fetch.*")


def get_listed_pages(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each distinct URL in ``entries``."""
    return get_latest_pages(pages).join(entries, "url", "semi")


def parse_fetches(pages: DataFrame, with_cells: bool = True) -> DataFrame:
    """Parse tables from successful fetches, deduplicating afterward to avoid shuffling HTML."""
    fetches = pages.filter(SUCCEEDED).select("page_id", "url", "html")
    return parse_pages(parallelize_scan(fetches, "page_id"), with_cells).dropDuplicates(
        ["page_id"]
    )


def read_fetches(
    pages: DataFrame, requested: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse_fn`` to successful fetches, returning one row per requested ``page_id``.

    HTML is never shuffled. A Bloom filter drops most unrequested fetches before ``parse_fn`` runs;
    false positives and duplicates are removed afterward.
    """
    fetches = parallelize_scan(pages.filter(SUCCEEDED).drop("status"), "page_id")
    parsed = parse_fn(probably_among(fetches, requested, "page_id"))
    return parsed.dropDuplicates(["page_id"]).join(
        requested.select("page_id"), "page_id", "semi"
    )


def table_catalog(pages: DataFrame) -> DataFrame:
    """List the tables in all successful fetches, with their section headings and column headers."""
    tables = each_table(parse_fetches(pages, with_cells=False))
    return tables.select("page_id", "table_no", "url", "heading", "headers")


def page_outcomes(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each entry's page as ``missing``, ``failed``, ``no_tables`` or ``ok``."""
    fetch_stats = pages.groupBy("url").agg(
        F.count_distinct("page_id").alias("n_fetches"),
        _latest_value(F.col("status")).alias("last_status"),
    )
    table_counts = get_latest_pages(count_tables(pages)).select("url", "n_tables")
    return entries.join(
        fetch_stats.join(table_counts, "url", "left"), "url", "left"
    ).selectExpr(
        *ENTRY_COLUMNS,
        "url",
        """CASE WHEN n_fetches IS NULL THEN 'missing' WHEN n_tables IS NULL THEN 'failed'
                WHEN n_tables = 0 THEN 'no_tables' ELSE 'ok' END AS outcome""",
        "if(n_tables IS NULL, last_status, 200) AS status",
        "coalesce(n_fetches, 0) AS n_fetches",
        "n_tables",
    )


def _latest_value(value: Column) -> Column:
    return F.max_by(value, F.struct(*FETCH_ORDER))
