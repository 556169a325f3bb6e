"""Row-by-row reference implementation of result cleaning, written for simplicity over speed."""

import ast
import math
import re

from rankcast.functions.text import MISSING_TOKENS
from rankcast.schemas import ALL_FIELDS, FIELDS
from tests.helpers import read_records


def present(text):
    return None if text in MISSING_TOKENS else text


def load_aliases(data_dir):
    """Load header aliases as a mapping from (kind, spelling) to canonical field name."""
    aliases = read_records(data_dir, "header_aliases")
    return {(row["kind"], row["spelling"]): row["field"] for row in aliases}


def select_header_level(levels):
    return levels[1] if len(levels) > 1 and levels[1] else levels[0] if levels else ""


def flatten_header(header):
    try:
        levels = ast.literal_eval(header)
    except (SyntaxError, ValueError):
        return header
    return (
        select_header_level(levels)
        if isinstance(levels, tuple) and len(levels) > 1
        else header
    )


def get_first_values(pairs):
    """Return the first non-missing value for each field from (field, text) pairs."""
    values = {}
    for field, text in pairs:
        if present(text) is not None:
            values.setdefault(field, text)
    return values


def clean_rows(rows, kind):
    """Filter and impute ordered {key: {field: text}} rows into (key, season, event, *fields) tuples."""
    valid_rows = [
        (key, row)
        for key, row in rows.items()
        if ("entrant" in row or "pos" in row)
        and not re.search("Piloto|Driver", row.get("entrant", ""))
    ]

    def find_matching_rows(row, candidates, *key_fields):
        if any(field not in row for field in key_fields):
            return []
        return [
            candidate
            for _, candidate in candidates
            if all(candidate.get(f) == row[f] for f in key_fields)
        ]

    result = []
    for i, (key, row) in enumerate(valid_rows):
        entrant_rows = find_matching_rows(
            row, valid_rows[:i][::-1] + valid_rows[i:], "season", "entrant"
        )
        fill_values = get_first_values(
            (f, entrant_row.get(f))
            for entrant_row in entrant_rows
            for f in ("car_no", "team")
        )
        if kind == "quali" and (
            position := len(
                find_matching_rows(row, valid_rows[: i + 1], "season", "event")
            )
        ):
            fill_values["pos"] = str(position)
        values = (
            (fill_values | row).get(f) if f in FIELDS[kind] else None
            for f in ALL_FIELDS
        )
        result.append(
            (key, _parse_season(row.get("season")), row.get("event"), *values)
        )
    return result


def _parse_season(text):
    try:
        number = float(text)
    except (TypeError, ValueError):
        return None
    return (
        int(number)
        if math.isfinite(number) and number % 1 == 0 and number < 2**31
        else None
    )
