"""Tests for the audit job's counts, review output and shuffle volume."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rankcast.operators import joins
from rankcast.plans.review import review_races
from rankcast.schemas import FIELDS, TABLE_SCHEMAS
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, read_csv_output

# Synthetic race results: (season, event, pos, entrant, points, grid).
RACE_ROWS = [
    # Valid race: duplicates count once, and one matching grid position is enough.
    *[(2024, "Alfa", "1", "Ana", "25", "1")] * 2,
    *[(2024, "Alfa", "2", None, None, "9")] * 2,
    (2024, "Alfa", "Ret", "Rui", "", "-0"),
    # Four rows share a position, with three different points values.
    (2024, "Beta", "2", "Ana", "5", "1"),
    (2024, "Beta", "3", "Rui", "8", "2"),
    *[(2024, "Beta", "3.0", "Rui", "8", "4")] * 2,
    (2024, "Beta", "3", "Eva", "1", "junk"),
    (2024, "Beta", "3", "Ivo", None, None),
    (2024, "Beta", "7", "Leo", "2", "5"),
    # Different points for the same position do not count as a points conflict.
    (2024, "", "1", "Ana", "9", "1"),
    (2024, "", "1", "Rui", "3", "2"),
    (2024, "Gama", None, None, None, None),
    (None, "Alfa", "2", "Ana", "1", "1"),
    (2024, None, "2", "Ana", "1", "1"),
]
# Synthetic qualifying results: (season, event, entrant, grid).
QUALI_ROWS = [
    *[
        (2024, "Alfa", *entry)
        for entry in [("Ana", "1"), ("Ana", "3"), (None, "2"), ("Rui", "0")]
    ],
    *[(2024, "Beta", *entry) for entry in [("Ana", "1.0"), ("Rui", "3"), ("Eva", "6")]],
    (2024, "Delta", "Ana", "1"),
    (None, "Alfa", "Ana", "2"),
]
EXPECTED_AUDIT_ROWS = [
    (2024, "Alfa", 2, 1, 0, 0, 0, 0, False),
    (2024, "Beta", 6, 0, 1, 2, 3, 1, True),
    (2024, "", 2, 2, 1, 0, 0, 0, True),
    (2024, "Gama", 0, 0, 0, 0, 0, 0, True),
]


def assert_edge_case_rows_are_audited(spark, output_dir):
    race_rows = [
        (i, season, event, pos, None, entrant, None, None, None, points, grid)
        for i, (season, event, pos, entrant, points, grid) in enumerate(RACE_ROWS)
    ]
    quali_rows = [
        (i, season, event, None, None, entrant, *[None] * 4, grid)
        for i, (season, event, entrant, grid) in enumerate(QUALI_ROWS)
    ]
    race_df = create_local_df(spark, race_rows, TABLE_SCHEMAS["race_results"])
    quali_df = create_local_df(spark, quali_rows, TABLE_SCHEMAS["quali_results"])
    assert_rows_equal(
        review_races(quali_df, race_df, str(output_dir)), EXPECTED_AUDIT_ROWS
    )
    assert sorted(
        int(row[0]) for row in read_csv_output(output_dir / "review")[1]
    ) == list(range(5, 15))


def test_audit_handles_duplicates_ties_and_nulls(spark, tmp_path):
    assert_edge_case_rows_are_audited(spark, tmp_path)


def test_audit_is_unaffected_by_filter_false_positives_hash_collisions_and_slice_size(
    spark, tmp_path, tiny_slices, monkeypatch
):
    for module in ("operators.audit", "plans.review"):
        monkeypatch.setattr(f"rankcast.{module}.probably_among", lambda df, *_: df)
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.hash(*keys) * 0)
    assert_edge_case_rows_are_audited(spark, tmp_path)


def test_empty_tables_produce_empty_output(spark, tmp_path):
    tables = (
        create_local_df(spark, [], TABLE_SCHEMAS[f"{kind}_results"])
        for kind in ("quali", "race")
    )
    assert review_races(*tables, str(tmp_path)).isEmpty()
    assert not read_csv_output(tmp_path / "review")[1]


def walk_plan_nodes(plan):
    """Return all nodes of an executed adaptive query plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return walk_plan_nodes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return walk_plan_nodes(plan.plan())
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in walk_plan_nodes(children.apply(i))
        ),
    ]


def test_only_suspect_entrants_are_shuffled_and_broadcasts_are_bounded(
    spark, tmp_path, monkeypatch
):
    def build_results(kind, grid_expr):
        field_exprs = {"pos": "id % 20 + 1", "entrant": "id", "grid": grid_expr}
        value_cols = (
            f"string({field_exprs.get(field, 0)}) AS {field}" for field in FIELDS[kind]
        )
        key_cols = ("id AS src_order", "2024 AS season", "string(id div 20) AS event")
        return spark.range(20_000, numPartitions=2).selectExpr(*key_cols, *value_cols)

    def capture_plan(write):
        def wrapper(writer, path):
            writer._df.collect()
            plan_nodes.extend(
                walk_plan_nodes(writer._df._jdf.queryExecution().executedPlan())
            )
            write(writer, path)

        return wrapper

    def get_metric_values(node_name, metric, column=""):
        matches = (
            n
            for n in plan_nodes
            if n.nodeName() == node_name and column in n.schema().sql()
        )
        return [node.metrics().apply(metric).value() for node in matches]

    plan_nodes = []
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 4)
    for method in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )
    quali_df = build_results("quali", "if(id % 400 = 0, -1, id)")
    bigint_season_df = quali_df.withColumn("season", F.expr("bigint(season)"))
    review_races(bigint_season_df, build_results("race", "id"), str(tmp_path))
    assert len(read_csv_output(tmp_path / "review")[1]) == 1_000
    assert (
        1_000
        <= sum(get_metric_values("Exchange", "shuffleRecordsWritten", "entrant"))
        < 2_000
    )
    assert max(get_metric_values("BroadcastExchange", "numOutputRows")) <= 2**4
