"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re
import subprocess
import sys

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rankcast.functions import names
from rankcast.operators import joins
from rankcast.operators.audit import audit_races, suspect_results
from rankcast.operators.ordered import last_n_per_group
from rankcast.operators.panel import join_sessions, numeric_panel
from rankcast.queries import evaluation, features, inputs, panel
from rankcast.schemas import FIELDS
from rankcast.sources.workspace import scratch_path
from rankcast.streaming.results import LivePanel
from tests.helpers import assert_rows_equal, settings

PYTHON_OPERATOR_PATTERN = "MapInArrow|EvalPython|InPandas|FlatMapGroups"
CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def plans_of(spark, sample, monkeypatch, capsys):
    """Return a function that captures the plans of a query's intermediate writes and final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    def capture_plans(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def test_audit_does_not_broadcast_positions_even_for_small_files(spark, sample, capsys):
    tables = inputs.results(spark, sample)
    suspect_results(tables["race"], audit_races(**tables)).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastExchange" not in plans


def get_shuffled_or_sorted_columns(plan):
    """Return the names of all columns that pass through a Sort or Exchange node."""
    children, columns = plan.children(), set()
    if re.search("Exchange|Sort", plan.nodeName()):
        columns.update(re.findall(r"\w+", plan.schema().catalogString()))
    return columns.union(
        *(
            get_shuffled_or_sorted_columns(children.apply(i))
            for i in range(children.size())
        )
    )


def test_scans_prune_unused_columns(plans_of):
    read_schemas = re.findall(
        r"_results\.parquet.*ReadSchema: (\S+)", plans_of(panel.event_ordinal)
    )
    assert read_schemas == ["struct<season:int,event:string,entrant:string>"] * 2


def test_last_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    last_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    ).explain()
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", capsys.readouterr().out, re.DOTALL
    )


def test_number_parsing_codegen_stays_under_jit_method_size_limit(
    spark, sample, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        inputs.panel(spark, sample).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_session_join_splits_skewed_null_key(spark, capsys):
    def create_results(kind, n_rows, null_condition):
        key_exprs = (
            f"if({null_condition}, NULL, 2024) AS season",
            "string(NULL) AS event",
        )
        entrant_expr = f"if({null_condition}, NULL, string(id))"
        field_exprs = (
            f"{entrant_expr if f == 'entrant' else 'md5(string(id))'} AS {f}"
            for f in FIELDS[kind]
        )
        return spark.range(n_rows, numPartitions=8).selectExpr(
            "id AS src_order", *key_exprs, *field_exprs
        )

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_join_conf):
        pairs = join_sessions(
            create_results("quali", 9000, "id = 0"),
            create_results("race", 9000, "id % 3 = 0"),
        )
        assert len(pairs.collect()) == 9000
        pairs.explain()
    assert "skew=true" in capsys.readouterr().out


def test_session_join_sorts_by_hash_and_handles_mismatched_key_types(
    spark, sample, capsys
):
    quali, race = inputs.results(spark, sample).values()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = join_sessions(quali, race)
        pairs.explain()
    assert len(re.findall(r"Sort \[[^#]*_hash#", capsys.readouterr().out)) == 2
    assert_rows_equal(
        join_sessions(quali, race.withColumn("season", F.expr("bigint(season)"))), pairs
    )


@pytest.mark.parametrize(("n_listed", "n_counted"), [(1, 300), (0, 1000)])
def test_full_join_keys_are_counted_only_for_skewed_races(
    spark, monkeypatch, n_listed, n_counted
):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def compute_entrant(row_id):
        calls.add(1)
        return row_id

    monkeypatch.setattr(joins, "MAX_LISTED_PARTS", n_listed)
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "if(id < 700, id div 20, NULL) race"
    )
    df = df.withColumn("entrant", compute_entrant("id"))
    joins.join_skewed(df, df, ["race", "entrant"], ["id", "id"])
    assert calls.value == n_counted


def live_pairs(quali, race):
    job = LivePanel(quali.sparkSession, scratch_path(quali.sparkSession, "panel"))
    return job.changes(LivePanel.source(quali, race))[LivePanel.PAIRS]


@pytest.mark.parametrize("join", [join_sessions, numeric_panel, live_pairs])
def test_many_to_many_hot_key_is_split_across_partitions(spark, join):
    def create_results(kind):
        entrant_expr = "if(id < 4000, 'Convidado', string(id))"
        field_exprs = (
            f"{entrant_expr if f == 'entrant' else 'string(1)'} AS {f}"
            for f in FIELDS[kind]
        )
        key_exprs = ("id AS src_order", "2024 AS season", "string(NULL) AS event")
        return spark.range(5000, numPartitions=1).selectExpr(*key_exprs, *field_exprs)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = join(create_results("quali"), create_results("race")).groupBy(
            F.spark_partition_id()
        )
        partition_stats = pairs.agg(
            F.count("*"), F.expr("sum(quali_order * race_order)")
        ).collect()
    _, sizes, checksums = zip(*partition_stats, strict=True)
    assert sum(sizes) == 4000**2 + 1000 and max(sizes) < sum(sizes) / 4
    assert sum(checksums) == sum(range(4000)) ** 2 + sum(
        n * n for n in range(4000, 5000)
    )


def test_event_hits_computes_ranks_and_hits_in_one_shuffle(plans_of):
    assert plans_of(evaluation.event_hits).count("Exchange") == 1
