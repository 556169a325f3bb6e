"""Tests that order-dependent operators match standard window results and split skewed groups."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankcast.operators import ordered
from rankcast.operators.medians import approximate_medians, exact_medians, impute
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, settings

SCHEMA = "key string, name string, id bigint, value double, rare double"
ORDER_COLUMNS = ["name", "id"]


@pytest.fixture(scope="module")
def rows():
    """Rows with a hot key, a hot null key and many small groups; ``rare`` is null across consecutive slices."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"k{i // 12}"] * 3),
            rng.choice(["x", "Y", "é", None]),
            i * 2**33,
            rng.choice([None, float(rng.randrange(9))]),
            float(i) if i % 61 == 30 else None,
        )
        for i in range(240)
    ]


@pytest.fixture(params=["whole", "sliced", "row by row", "all sliced"])
def table(request, spark, rows, monkeypatch):
    if request.param != "whole":
        request.getfixturevalue("tiny_slices")
    if request.param == "all sliced":
        monkeypatch.setattr(ordered, "MAX_LISTED_GROUPS", 1)
    # With fewer rows than partitions, a slice is shorter than the maximum lag.
    input_rows = rows[25:41] if request.param == "row by row" else rows
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield create_local_df(spark, input_rows, SCHEMA), group_rows_by_key(input_rows)


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[1] is None, row[1] or "", row[2]))


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for row in sort_rows(rows):
        groups[row[0]].append(row)
    return list(groups.values())


def test_assigns_row_numbers_per_group(table):
    df, groups = table
    numbered = ordered.with_row_numbers(df, ["key"], {"place": ORDER_COLUMNS})
    assert_rows_equal(
        numbered, [(*row, i) for group in groups for i, row in enumerate(group, 1)]
    )


def test_computes_lags_per_group(table):
    df, groups = table
    expected = [
        (*row, *(group[i - lag][2:4] if i >= lag else None for lag in (1, 2, 3)))
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows_equal(
        ordered.with_lags(df, ["key"], ORDER_COLUMNS, ["id", "value"], 3), expected
    )


def test_gaps_fill_forward_then_backward(table):
    def get_fill_value(group, row_idx, col_idx):
        candidates = (
            row[col_idx] for row in group[: row_idx + 1][::-1] + group[row_idx:]
        )
        return next((value for value in candidates if value is not None), None)

    df, groups = table
    filled = ordered.fill_gaps(
        df, ["key"], ORDER_COLUMNS, {"v": F.col("value"), "r": F.col("rare")}
    )
    expected = [
        (*row, get_fill_value(group, i, 3), get_fill_value(group, i, 4))
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows_equal(filled, expected)


def test_skewed_group_is_split_across_partitions(spark, tiny_slices):
    df = spark.range(8000).selectExpr("'hot' AS key", "id")
    numbered = ordered.with_row_numbers(df, ["key"], {"place": ["id"]})
    partition_counts = (
        numbered.filter("place = id + 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 8000 and max(sizes) < 4000


def test_assigns_global_row_numbers(spark, rows, tiny_slices):
    numbered = ordered.number_rows(
        create_local_df(spark, rows, SCHEMA), ORDER_COLUMNS, "n", start=1
    )
    assert numbered.size == len(rows)
    assert_rows_equal(
        numbered.rows, [(*row, i) for i, row in enumerate(sort_rows(rows), 1)]
    )


def test_number_rows_handles_empty_input(spark):
    numbered = ordered.number_rows(
        create_local_df(spark, [], SCHEMA), ORDER_COLUMNS, "n"
    )
    assert (numbered.size, numbered.rows.collect()) == (0, [])


@pytest.mark.parametrize("max_listed", [1000, 10])
def test_exact_medians(spark, tiny_slices, monkeypatch, max_listed):
    monkeypatch.setattr("rankcast.operators.medians.MAX_LISTED_VALUES", max_listed)
    rng = random.Random(5)
    columns = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd": [rng.random() for _ in range(101)],
        "tied": [float(rng.randrange(3)) for _ in range(100)],
        "single": [-4.0],
        "none": [],
    }
    padded = zip(
        *(values + [None] * (101 - len(values)) for values in columns.values())
    )
    df = create_local_df(spark, padded, ", ".join(f"{name} double" for name in columns))
    medians = exact_medians(df, list(columns))
    assert medians == {
        name: statistics.median(values) for name, values in columns.items() if values
    }
    last_row = impute(df, medians).collect()[-1]
    assert (last_row.even, last_row.none, last_row.n_imputed) == (2.5, None, 3)


def test_approximate_medians_report_all_columns_for_empty_input(spark):
    df = create_local_df(spark, [], "a double, b double")
    assert_rows_equal(
        approximate_medians(df, ["a", "b"]), [("a", 0, None), ("b", 0, None)]
    )


def test_with_lags_evaluates_expensive_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def compute_key(row_id):
        calls.add(1)
        return row_id % 4

    df = spark.range(40, numPartitions=2).withColumn("key", compute_key("id"))
    lagged = ordered.with_lags(df, ["key"], ["id"], ["id"], 1)
    expected = [(row_id, row_id - 4 if row_id >= 4 else None) for row_id in range(40)]
    assert_rows_equal(lagged.select("id", "previous_1.id"), expected)
    assert calls.value == 40
