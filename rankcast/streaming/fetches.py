"""Incremental jobs that consume the stream of page fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.operators.extraction import raw_results
from rankcast.operators.html_tables import (
    choose_tables,
    count_tables,
    each_cell,
    parse_pages,
)
from rankcast.operators.pages import SUCCEEDED, get_listed_pages, read_fetches
from rankcast.schemas import CELL_COLUMNS, ENTRY_COLUMNS
from rankcast.sources.tables import repartition_if_small
from rankcast.sources.workspace import materialize
from rankcast.streaming.job import IncrementalJob
from rankcast.streaming.store import TableSpec


class IncrementalExtraction(IncrementalJob):
    """Maintain the raw results for each calendar entry from the latest fetch of its page.

    A page's tables are stored in one row, so an upsert replaces all of its cells at once. Newer
    fetches are selected using only metadata columns, so no HTML is shuffled or written.
    """

    PAGES = TableSpec(
        "pages",
        "url string, page_id bigint, fetched_at timestamp_ntz, tables array<struct<kind: string, "
        "col_nos: array<int>, header_paths: array<array<string>>, rows: array<array<string>>>>",
        key=("url",),
        looked_up_by=("url",),
    )

    def __init__(self, entries_df: DataFrame, folder: str):
        super().__init__(entries_df.sparkSession, folder)
        self._entries = entries_df

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        latest_df = materialize(
            get_listed_pages(self._entries, batch_df.drop("html")), self.spark
        )
        stored_df = self.store.lookup(self.PAGES, latest_df.select("url"))
        stored_df = stored_df.selectExpr("url", "struct(fetched_at, page_id) AS stored")
        updates_df = latest_df.join(stored_df, "url", "left").filter(
            "stored IS NULL OR struct(fetched_at, page_id) > stored"
        )
        page_ids_df = materialize(updates_df.select("page_id"))
        return read_fetches(
            batch_df, page_ids_df, lambda html: choose_tables(parse_pages(html))
        )

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        return {self.PAGES: batch_df}

    def result(self) -> DataFrame:
        cells_df = each_cell(raw_results(self._entries, self.store.read(self.PAGES)))
        return cells_df.select("kind", *ENTRY_COLUMNS, "page_id", *CELL_COLUMNS)

    def skipped(self) -> DataFrame:
        """Return the current pages that could not be parsed."""
        return (
            self.store.read(self.PAGES)
            .filter("tables IS NULL")
            .select("url", "page_id")
        )


class FetchHealth(IncrementalJob):
    """Maintain daily counts of deduplicated fetches that failed, had no tables or were usable."""

    COUNTS = {
        "n_fetches": "true",
        "n_failed": "NOT succeeded",
        "n_no_tables": "succeeded AND n_tables = 0",
        "n_ok": "n_tables > 0",
    }
    SEEN = TableSpec("seen", "page_id bigint", key=(), looked_up_by=("page_id",))
    DAYS = TableSpec(
        "days",
        ", ".join(["fetch_date date", *(f"{name} bigint" for name in COUNTS)]),
        key=("fetch_date",),
        looked_up_by=("fetch_date",),
    )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        fetches_df = batch_df.selectExpr(
            "page_id",
            "date(fetched_at) AS fetch_date",
            f"coalesce({SUCCEEDED}, false) AS succeeded",
            f"if({SUCCEEDED}, html, NULL) AS html",
        )
        return count_tables(repartition_if_small(fetches_df)).distinct()

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        seen_df = self.store.lookup(self.SEEN, batch_df.select("page_id"))
        new_df = materialize(batch_df.join(seen_df, "page_id", "anti"))
        indicators = (
            f"bigint({condition}) AS {name}" for name, condition in self.COUNTS.items()
        )
        daily_counts_df = (
            self.store.lookup(self.DAYS, new_df.select("fetch_date"))
            .unionByName(new_df.selectExpr("fetch_date", *indicators))
            .groupBy("fetch_date")
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        )
        return {self.SEEN: new_df, self.DAYS: daily_counts_df}

    def result(self) -> DataFrame:
        return self.store.read(self.DAYS)
