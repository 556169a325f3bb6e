"""Tests for the page queries, checked against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pytest
from rankcast.queries import streams
from rankcast.schemas import KINDS
from tests.helpers import assert_rows_equal, read_records
from tests.odd_tables import write_table
from tests.plain_html import extract_result_cells, parse_tables


def read_fetches(data_dir):
    """Return fetches deduplicated by ``page_id``, oldest first."""
    fetches_by_id = {
        row["page_id"]: row for row in read_records(data_dir, "event_pages")
    }
    return sorted(
        fetches_by_id.values(), key=lambda row: (row["fetched_at"], row["page_id"])
    )


def read_successful_fetches(data_dir):
    return [fetch for fetch in read_fetches(data_dir) if fetch["status"] == 200]


def resolve_calendar_entries(data_dir):
    """Yield each calendar entry's four-column key, URL and latest successful fetch (or None)."""
    latest_by_url = {fetch["url"]: fetch for fetch in read_successful_fetches(data_dir)}
    for row in sorted(
        read_records(data_dir, "event_calendar"), key=lambda row: row["calendar_pos"]
    ):
        for season_pos, season in enumerate(row["seasons"] or [], 1):
            if season is not None:
                url = f"https://wiki.example/wiki/{row['event'].replace(' ', '_')}_de_{season}"
                yield (
                    row["calendar_pos"],
                    season_pos,
                    season,
                    row["event"],
                ), url, latest_by_url.get(url)


def iter_result_cells(data_dir, kind):
    for entry, _, page in resolve_calendar_entries(data_dir):
        for cell in extract_result_cells(page["html"], kind) if page else []:
            yield entry, page["page_id"], cell


def parse_all_tables(data_dir):
    return [
        (fetch, table)
        for fetch in read_successful_fetches(data_dir)
        for table in parse_tables(fetch["html"])
    ]


def test_streaming_extraction_matches_reference(spark, odd):
    expected = [
        (kind, *entry, page_id, *cell)
        for kind in KINDS
        for entry, page_id, cell in iter_result_cells(odd, kind)
    ]
    assert_rows_equal(streams.stream_extract_results(spark, odd), expected)


def test_streaming_fetch_health_matches_reference(spark, odd):
    daily_counts = defaultdict(Counter)
    for fetch in read_fetches(odd):
        parse_status = "ok" if parse_tables(fetch["html"]) else "none"
        outcome = parse_status if fetch["status"] == 200 else "failed"
        daily_counts[fetch["fetched_at"].date()][outcome] += 1
    expected = [
        (day, n.total(), n["failed"], n["none"], n["ok"])
        for day, n in daily_counts.items()
    ]
    assert_rows_equal(streams.stream_fetch_health(spark, odd), expected)


def write_pages(data_dir, *pages):
    """Write the synthetic pages and an event calendar with one season per page."""
    format_url = "https://wiki.example/wiki/Alfa_de_{}".format
    fetched_at = datetime(2024, 1, 1)
    rows = [(i, format_url(i), 200, fetched_at, html) for i, html in enumerate(pages)]
    write_table(data_dir, "event_pages", rows)
    write_table(data_dir, "event_calendar", [(1, "Alfa", list(range(len(pages))))])
    return str(data_dir)


def pivot_result_fields(data_dir, kind):
    cells_by_entry = defaultdict(list)
    header_positions = {}
    record_no = 0
    for entry, _, cell in iter_result_cells(data_dir, kind):
        cells_by_entry[entry].append(cell)
    for (*_, season, event), cells in cells_by_entry.items():
        paths = {col: path or (str(col - 1),) for _, col, path, _ in cells}
        seen, resolved_paths = Counter(), {}
        for col, path in sorted(paths.items()):
            resolved_paths[col] = (
                (*path[:-1], f"{path[-1]}.{seen[path]}") if seen[path] else path
            )
            seen[path] += 1
        resolved_paths |= {
            name: (name, *[""] * (len(path) - 1)) for name in ("Ano", "GP")
        }
        last_col_by_path = {path: col for col, path in resolved_paths.items()}
        headers = {
            c: repr(p) if len(p) > 1 else p[0]
            for c, p in resolved_paths.items()
            if last_col_by_path[p] == c
        }
        for header in headers.values():
            header_positions.setdefault(header, len(header_positions) + 1)
        for row_no in sorted({cell[0] for cell in cells}):
            record_no += 1
            text_by_col = {col: text for row, col, _, text in cells if row == row_no}
            for col, text in (text_by_col | {"Ano": str(season), "GP": event}).items():
                if col in headers:
                    yield kind, record_no, header_positions[headers[col]], headers[
                        col
                    ], text
