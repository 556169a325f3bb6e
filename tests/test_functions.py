"""Tests for column functions on hand-picked values. All malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from rankcast import racing
from rankcast.functions.headers import flatten_header, path_name
from rankcast.functions.numbers import (
    lap_seconds,
    round_half_even,
    to_number,
    to_season,
)
from rankcast.functions.text import null_if_missing, text_shape
from rankcast.sources.tables import create_local_df


@pytest.fixture
def check(spark):
    def assert_outputs(func, expected, null_cases=(), data_type="string"):
        cases = expected | dict.fromkeys(null_cases)
        df = create_local_df(spark, zip(cases), f"value {data_type}").select(
            func("value")
        )
        assert dict(zip(cases, (row[0] for row in df.collect()), strict=True)) == cases

    return assert_outputs


def wrap_column_function(func):
    return lambda col_name: func(F.col(col_name))


def test_number_parsing(check):
    sevens = dict.fromkeys(["7", "07", "+7", "7.0", "7.", "7e0", " 7\t\n", "70E-1"], 7)
    invalid = [
        "Ret",
        "17†",
        "25F",
        "3d",
        "1_0",
        "NaN",
        "Infinity",
        "12,5",
        "７",
        "1e999",
        "0x1p3",
    ]
    check(
        to_number,
        sevens | {"12.5": 12.5, "-.5": -0.5},
        [*invalid, "7\u00a0", ".", "1e", "", None],
    )


def test_season_parsing(check):
    valid = {
        "2014": 2014,
        "2014.0": 2014,
        " 2014 ": 2014,
        "2.014e3": 2014,
        "2147483647": 2**31 - 1,
    }
    check(to_season, valid, ["2014.5", "2014–15", "2014F", "2147483648", None])


def test_lap_time_parsing(check):
    times = dict.fromkeys(
        ["1:23.456", "1.23.456", "1:23:456", " 1 : 23 . +456 "], 83.456
    )
    times |= {"53.377": 53.377, "1:23.4": 83.004, "1:23": 1.023, f"{10**20}.0": 1e20}
    invalid = [
        "83",
        "1:02:03.456",
        "1:23,456",
        "1:23.456*",
        "1:.4",
        "no time",
        "",
        None,
    ]
    check(lap_seconds, times | {"-1:30.-500": -30.5}, [*invalid, "9" * 400 + ".0"])


def test_rounds_half_to_even(check):
    check(
        round_half_even, {1.5: 2, 2.5: 2, 3.5: 4, 3.75: 4, -62.5: -62}, [None], "double"
    )
    check(
        lambda x: round_half_even(x).cast("string"), {-0.4: "0.0"}, data_type="double"
    )


def test_missing_value_tokens_match_exactly(check):
    unchanged = {text: text for text in [" ", " NA", "na", "none", "0"]}
    check(
        wrap_column_function(null_if_missing),
        unchanged,
        ["", "NA", "#N/A N/A", "<NA>", None],
    )


def test_text_shape_masks_digits_and_letters(check):
    check(
        wrap_column_function(text_shape),
        {"1:23.456": "9:99.999", "Ana Límà": "a a", "+1 volta": "+9 a"},
    )


def test_flattens_tuple_headers(check):
    unchanged = [
        "Pos.",
        "('a',)",
        "('a', ",
        "('a', 'b'",
        "(a, b)",
        "('a', 1)",
        "a\\n",
        "()",
        "",
    ]
    flattened = {
        "('Tempos', 'Q1')": "Q1",
        "('Ano', '')": "Ano",
        "('a', 'b', 'c, d')": "b",
        "('a','b',)": "b",
        "('', '')": "",
        """("Voltas'", "")""": "Voltas'",
        r"('x', 'Voltas\'')": "Voltas'",
        r"('x', 'a\xa0bº\U0001f3c1\n\\n\q$1')": "a\xa0bº\U0001f3c1\n\\n\\q$1",
        r"('x', '\ud800')": r"\ud800",
    }
    check(
        wrap_column_function(flatten_header),
        flattened | {header: header for header in unchanged},
        [None],
    )


def test_header_paths(check):
    paths = {("Tempos", "Q1"): "Q1", ("Ano", ""): "Ano", ("Pos",): "Pos", (): ""}
    check(wrap_column_function(path_name), paths, data_type="array<string>")


def test_table_signatures(check):
    race_cases = {
        ("Laps", "Time/Retired", "Points"): True,
        ("Pts.", "Voltas'", "Tempos"): True,
        ("Voltas", "Tempo", "Pts"): False,
        ("Voltas", "tempo", "Pontos"): False,
        (): False,
    }
    quali_cases = {("Driver", "Q1", "Q2"): True, ("Pilotos", "Q1", "Q2", "Q3"): False}
    check(
        wrap_column_function(racing.SIGNATURES["race"].matches),
        race_cases,
        data_type="array<string>",
    )
    check(
        wrap_column_function(racing.SIGNATURES["quali"].matches),
        quali_cases,
        data_type="array<string>",
    )
