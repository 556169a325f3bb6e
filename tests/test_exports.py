"""Tests for the CSV export queries, using the standard library's csv reader as a reference."""

import csv
import io
import random
from collections import Counter

import pytest
from rankcast.queries import exports
from rankcast.schemas import KINDS
from rankcast.sources.tables import read_table
from tests import plain_cleaning
from tests.helpers import assert_rows_equal, read_records
from tests.plain_cleaning import present

EOF_MARKER = "end of file"
QUALI_HEADER = "Ano,GP,Pos,No,Piloto,Construtor,Q1,Q2,Q3,Grid\n"


def parse_export_files(data_dir):
    """Yield each file's ID, kind, header, accepted records by row number, and rejected row numbers."""
    for row in sorted(
        read_records(data_dir, "raw_exports"), key=lambda row: row["file_id"]
    ):
        text = (row["csv_text"] or "").removeprefix("\ufeff")
        # Mask bare carriage returns, which csv.reader would treat as record terminators.
        text = text.replace("\r", "\0").replace("\0\n", "\r\n")
        reader = csv.reader(io.StringIO(f"{text}\n{EOF_MARKER}", newline=""))
        records = [
            [field.replace("\0", "\r") for field in record]
            for record in reader
            if record
        ]
        truncated = [] if records.pop() == [EOF_MARKER] else [len(records)]
        header, *data = records or [[]]
        accepted = {
            row_no: record
            for row_no, record in enumerate(data, 1)
            if len(record) <= len(header)
        }
        rejected = [
            row_no for row_no in range(1, len(data) + 1) if row_no not in accepted
        ] + truncated
        yield row["file_id"], row["kind"], header, accepted, rejected


def union_exports(data_dir, kind):
    """Return file counts per header, in first-seen order, and records by key for one kind."""
    headers, rows = Counter(), {}
    for file_id, file_kind, header, accepted, _ in parse_export_files(data_dir):
        if file_kind == kind:
            headers.update(list(dict.fromkeys(header)))
            for row_no, record in accepted.items():
                rows[file_id, row_no] = dict(
                    reversed(list(zip(header, map(present, record))))
                )
    return headers, rows


def test_csv_scan_matches_reference(spark, folder):
    expected = [
        (file_id, row_no, col_idx + 1, kind, header[col_idx], text)
        for file_id, kind, header, accepted, _ in parse_export_files(folder)
        for row_no, record in accepted.items()
        for col_idx, text in enumerate(record)
        if present(text) is not None
    ]
    assert_rows_equal(exports.csv_scan_strings(spark, folder), expected)


def test_union_with_schema_drift_matches_reference(spark, odd):
    expected = []
    for kind in KINDS:
        headers, rows = union_exports(odd, kind)
        for position, (header, n_files) in enumerate(headers.items(), 1):
            n_values = sum(row.get(header) is not None for row in rows.values())
            expected.append(
                (kind, header, position, n_files, n_values, len(rows) - n_values)
            )
    assert_rows_equal(exports.union_drifting(spark, odd), expected)


def test_cleaning_matches_reference(spark, folder):
    expected = []
    aliases = plain_cleaning.load_aliases(folder)
    for kind in KINDS:
        headers, rows = union_exports(folder, kind)
        all_aliases = aliases | {(kind, "Ano"): "season", (kind, "GP"): "event"}
        fields = {
            header: all_aliases.get((kind, plain_cleaning.flatten_header(header)))
            for header in headers
        }
        values = {
            key: plain_cleaning.get_first_values(
                (field, row.get(h)) for h, field in fields.items()
            )
            for key, row in rows.items()
        }
        expected += [
            (*key, kind, *rest)
            for key, *rest in plain_cleaning.clean_rows(values, kind)
        ]
    assert_rows_equal(exports.clean_exports(spark, folder), expected)
