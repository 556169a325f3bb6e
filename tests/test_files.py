"""Tests for file I/O and the shared scratch directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from rankcast.errors import MissingInputError, RankcastError
from rankcast.queries import cleaning, features
from rankcast.sources.csv_files import read_csv, materialize_csv, write_csv
from rankcast.sources.files import StoragePath
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import materialize, scratch_path
from tests.helpers import assert_rows_equal, read_csv_output
from tests.odd_tables import CSV_EDGE_CASE_STRINGS


def test_csv_round_trip_preserves_text_and_nested_values(spark, tmp_path):
    texts = [
        *CSV_EDGE_CASE_STRINGS,
        "",
        None,
        "53.900",
        '\\"',
        '""',
        "\0",
        "\t",
        "\U0001f3c1",
        "x" * 100_000,
    ]
    rows = [(text, i, [[text], []], text) for i, text in enumerate(texts)]
    schema = "a string, n bigint, nested array<array<string>>, z string"
    assert_rows_equal(
        materialize_csv(create_local_df(spark, rows, schema), str(tmp_path / "out")),
        rows,
    )


def test_write_csv_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(50), str(tmp_path))
    write_csv(spark.range(0), str(tmp_path))
    assert read_csv_output(tmp_path) == (["id"], [])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(RankcastError, match="Not overwriting"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "table.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


@pytest.mark.parametrize(
    ("query", "table"),
    [(cleaning.clean_race, "raw_race"), (features.build_features, "quali_results")],
)
def test_missing_input_error_includes_table_name(spark, tmp_path, query, table):
    with pytest.raises(MissingInputError, match=f"{table} not found"):
        query(spark, str(tmp_path))


def test_same_size_edit_changes_directory_fingerprint(spark, tmp_path):
    directory = StoragePath(spark, str(tmp_path))
    part_file = tmp_path / "part"
    part_file.write_text("Ana")
    os.utime(part_file, (1, 1))
    before = directory.fingerprint()
    assert directory.fingerprint() == before
    part_file.write_text("Zoe")
    assert directory.fingerprint() != before


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RankcastError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
