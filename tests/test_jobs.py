"""End-to-end job tests covering CLI runs, reruns and recovery after interruption."""

import csv
import json

import pytest

from rankcast.cli import main
from rankcast.errors import MissingInputError, RankcastError
from rankcast.models.settings import Setting
from rankcast.plans import chain
from rankcast.plans.form_history import FormHistory
from rankcast.plans.progress import RunCheckpoint
from rankcast.queries import inputs
from rankcast.queries.form_sql import FORM_HISTORY
from rankcast.racing import CLEAN_HEADERS
from rankcast.schemas import KINDS
from rankcast.sources.files import StoragePath
from rankcast.sources.tables import read_table, table_path
from rankcast.sources.workspace import materialize
from tests.helpers import assert_matches_sql, read_csv_output, read_records

FAST_SETTING = Setting(n_trees=4, learning_rate=0.4, max_depth=2)


def stop(*_args, **_options):
    raise InterruptedError


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


def list_part_files(directory, pattern):
    """Return the part files of matching outputs. Spark generates new names on every write."""
    return set(directory.glob(f"{pattern}/part-*"))


def test_cli_runs_extract_clean_and_backtest_in_sequence(
    spark, sample, tmp_path, caplog
):
    calendar, pages = (
        table_path(sample, name) for name in ("event_calendar", "event_pages")
    )
    assert run("extract", calendar=calendar, pages=pages, output=tmp_path) == 0
    for kind in ("race", "quali"):
        assert (
            run("clean", kind=kind, input=tmp_path / f"raw_{kind}", output=tmp_path)
            == 0
        )
    tables = {kind: tmp_path / f"clean_{kind}" for kind in ("race", "quali")}
    search_space = json.dumps({"n_trees": [20], "max_depth": [2, 3]})
    assert (
        run(
            "backtest",
            "--fit-on-past",
            **tables,
            output=tmp_path,
            space=search_space,
            folds=2,
        )
        == 0
    )

    header, (metrics,) = read_csv_output(tmp_path / "metrics")
    assert float(metrics[header.index("r2")]) > 0.3
    assert "best_setting" in caplog.text and "winner_rate" in caplog.text


def test_cli_cleans_exported_files(spark, tmp_path):
    input_dir = tmp_path / "wide"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "Pos.,Piloto,Equipe,Ano,GP\n1,Ana,Azul,2024.0,Alfa\n", "utf-8-sig"
    )
    (input_dir / "b.csv").write_text("Driver,Ano,GP,Q1\nAna,2024.0,Alfa,53.900\n")
    assert (
        run(
            "clean",
            kind="quali",
            layout="exports",
            input=input_dir,
            output=tmp_path / "out",
        )
        == 0
    )
    assert sorted(read_csv_output(tmp_path / "out/clean_quali")[1]) == [
        ["1", "1", "2024", "Alfa", "1", "", "Ana", "Azul", "", "", "", ""],
        ["2", "1", "2024", "Alfa", "2", "", "Ana", "Azul", "53.900", "", "", ""],
    ]


def test_cli_cleans_wide_table(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Pos.,Piloto,Tempo/retirada,Tempo/Retirada,Equipe,Ano,\"('GP', '')\"\r\n"
        '1,Ana,N/A,"+1, ""x""\n y",,2024,Alfa\r\n'
        "2,Bo,1,2,3,4,5,too many\r\n\r\n"
        "Pos.,Piloto\r\n"
        "3,Ana,Motor,other,Azul,2024\r\n",
        "utf-8-sig",
    )
    output_dir = tmp_path / "out"
    assert (
        run(
            "clean",
            kind="race",
            layout="wide",
            input=tmp_path / "raw.csv",
            output=output_dir,
        )
        == 0
    )
    assert sorted(read_csv_output(output_dir / "clean_race")[1]) == [
        ["1", "1", "2024", "Alfa", "1", "", "Ana", "Azul", "", '+1, "x"\n y', "", ""],
        ["1", "4", "2024", "", "3", "", "Ana", "Azul", "", "Motor", "", ""],
    ]
    assert read_csv_output(output_dir / "rejected_records")[1] == [
        ["1", "2", "race", "too_many_fields"]
    ]


def test_cli_explores_pages_and_extracts_wide_tables(spark, odd, tmp_path):
    calendar, pages = (
        table_path(odd, name) for name in ("event_calendar", "event_pages")
    )
    assert run("explore", pages=pages, output=tmp_path) == 0
    assert read_csv_output(tmp_path / "tables")[1]
    assert (
        run("extract", "--wide", calendar=calendar, pages=pages, output=tmp_path) == 0
    )
    header, rows = read_csv_output(tmp_path / "raw_race")
    assert {"Ano", "GP", "Voltas"} <= set(header)
    assert (
        run(
            "stack", kind="race", input=tmp_path / "raw_race", output=tmp_path / "again"
        )
        == 0
    )
    stacked_header, stacked_rows = read_csv_output(tmp_path / "again/raw_race")
    assert (stacked_header, len(stacked_rows)) == (header, len(rows))


def test_cli_runs_model_jobs(spark, sample, tmp_path):
    tables = {kind: tmp_path / f"{kind}.csv" for kind in KINDS}
    for kind, path in tables.items():
        rows = sorted(
            tuple(row.values()) for row in read_records(sample, f"{kind}_results")
        )
        seasons = (2021, 2022, 2023, 2024) if kind == "quali" else (2021, 2022, 2023)
        with path.open("w", encoding="utf-8-sig", newline="") as file:
            recent_rows = (row[1:] for row in rows if row[1] in seasons)
            csv.writer(file).writerows([CLEAN_HEADERS[kind], *recent_rows])
    params_json = json.dumps(FAST_SETTING._asdict())
    output_dir = tmp_path / "out"

    def read_distinct_values(table, column):
        header, records = read_csv_output(output_dir / table)
        return {record[header.index(column)] for record in records}

    assert (
        run("tune", **tables, output=output_dir, space='{"n_trees": [1, 2]}', folds=2)
        == 0
    )
    assert read_distinct_values("search_scores", "n_trees") == {"1", "2"}
    assert run("train", **tables, model=output_dir / "model", setting=params_json) == 0
    assert run("forecast", **tables, model=output_dir / "model", output=output_dir) == 0
    assert "2024" in read_distinct_values("forecasts", "season")
    assert run("walk-forward", **tables, output=output_dir, setting=params_json) == 0
    assert read_distinct_values("season_metrics", "season") == {"2022", "2023"}


def test_cli_writes_audit_feature_and_form_history_tables(spark, odd, tmp_path):
    tables = {kind: table_path(odd, f"{kind}_results") for kind in KINDS}
    for command in ("audit", "features", "form-history"):
        assert run(command, **tables, output=tmp_path) == 0
    suspect_races = {
        tuple(row[:2])
        for row in read_csv_output(tmp_path / "race_audit")[1]
        if "true" in row
    }
    assert (
        {tuple(row[1:3]) for row in read_csv_output(tmp_path / "review")[1]}
        == suspect_races
        != set()
    )
    assert read_csv_output(tmp_path / "features")[1]
    history_df = FormHistory(spark, str(tmp_path / "form_history")).read()
    assert_matches_sql(
        history_df.drop("finish_pos", "points", "quali_pos"), FORM_HISTORY, odd
    )


def test_cli_runs_queries_and_streams(spark, odd, tmp_path):
    assert run("query", "season_split", data=odd, output=tmp_path) == 0
    assert len(read_csv_output(tmp_path / "season_split")[1]) == 4
    results_path = table_path(odd, "race_results")
    export_dir = tmp_path / "export"
    assert (
        run(
            "follow",
            "form",
            input=results_path,
            output=tmp_path / "form",
            export=export_dir,
        )
        == 0
    )
    assert list_part_files(tmp_path, "form/entrants/*")
    assert "Convidado" in [row[0] for row in read_csv_output(export_dir)[1]]


def test_cli_fails_fast_on_unknown_hyperparameter(capsys):
    with pytest.raises(SystemExit):
        run("train", quali="q", race="r", model="m", setting='{"trees": 3}')
    assert "trees not among n_trees" in capsys.readouterr().err


def test_cli_exits_with_error_on_missing_input(spark, tmp_path, caplog):
    assert run("tune", quali=tmp_path / "q", race=tmp_path / "r", output=tmp_path) == 1
    assert "Missing input: quali_results" in caplog.text


def test_pipeline_resumes_after_last_completed_stage(
    spark, sample, tmp_path, monkeypatch
):
    calendar, pages = (
        table_path(sample, name) for name in ("event_calendar", "event_pages")
    )
    pipeline = chain.Pipeline(
        spark, calendar, pages, None, str(tmp_path), setting=FAST_SETTING
    )
    completed_files = set()
    for failing_step in ("write_clean_extracted", "holdout_forecasts", "publish"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(chain, failing_step, stop)
            pipeline.report()
        assert list_part_files(tmp_path, "*") > completed_files
        completed_files = list_part_files(tmp_path, "*")

    report = pipeline.report().first()
    assert (
        list_part_files(tmp_path, "*") - list_part_files(tmp_path, "report")
        == completed_files
    )
    header, rows = read_csv_output(tmp_path / "forecasts")
    errors = [
        abs(float(row[header.index("finish_pos")]) - float(row[-2])) for row in rows
    ]
    assert (report.n_test, report.mae) == pytest.approx(
        (len(errors), sum(errors) / len(errors))
    )
    assert report.mae <= report.rmse < report.baseline_rmse


def test_pipeline_fails_if_completed_stage_output_is_missing(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(chain.Extraction, "write", lambda *_args: None)
    calendar, pages = (
        table_path(odd, name) for name in ("event_calendar", "event_pages")
    )
    with pytest.raises(MissingInputError, match="raw_race"):
        chain.Pipeline(spark, calendar, pages, None, str(tmp_path)).results()


def test_checkpoint_resumes_only_incomplete_runs_with_same_inputs(spark, tmp_path):
    def start_run(*fingerprints):
        return RunCheckpoint(spark, str(tmp_path), fingerprints)

    start_run("a").finish("raw")
    assert not start_run("a").is_due("raw")
    assert start_run("b").is_due("raw") and start_run("a").is_due("raw")
    checkpoint = start_run("a")
    checkpoint.finish("raw")
    checkpoint.complete()
    assert start_run("a").is_due("raw")


def test_form_history_rejects_out_of_order_season(spark, odd, tmp_path):
    panel_df = inputs.panel(spark, odd)
    history = FormHistory(spark, str(tmp_path))
    history.create(panel_df, before=2021)
    history.add_season(panel_df, 2022)
    with pytest.raises(RankcastError, match="Cannot add 2021"):
        history.add_season(panel_df, 2021)


def test_form_history_reprocesses_only_incomplete_season(
    spark, odd, tmp_path, monkeypatch
):
    panel_df = materialize(inputs.panel(spark, odd))
    history = FormHistory(spark, str(tmp_path))
    history.create(panel_df, before=2024)
    history.add_season(panel_df.filter("season = 2024"), 2024)
    completed_files = list_part_files(tmp_path, "season=*/*")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "touch", stop)
        history.add_season(panel_df.filter("entrant = 'Bo'"), 2025)
    assert history.read().filter("season = 2025").isEmpty()

    history.create(panel_df, before=2024)
    history.add_season(panel_df, 2024)
    history.catch_up(panel_df)
    assert completed_files and completed_files == list_part_files(
        tmp_path, "season=*/*"
    ) - list_part_files(tmp_path, "season=2025/*")
    assert_matches_sql(
        history.read().drop("finish_pos", "points", "quali_pos"), FORM_HISTORY, odd
    )
