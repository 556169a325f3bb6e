"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast import racing
from rankcast.errors import RankcastError
from rankcast.models.forecaster import Forecaster
from rankcast.models.search import Search
from rankcast.models.settings import N_CANDIDATES, SEARCH_SPACE, SEED, Setting
from rankcast.operators.features import Features
from rankcast.operators.pages import expand_calendar, table_catalog
from rankcast.operators.panel import numeric_panel
from rankcast.operators.splits import N_FOLDS
from rankcast.operators.timeline import HAS_RACE_KEY
from rankcast.plans import clean, forecast, loading
from rankcast.plans.chain import Pipeline
from rankcast.plans.extract import extract, read_extracted
from rankcast.plans.form_history import FormHistory
from rankcast.plans.reports import publish
from rankcast.plans.review import review_races
from rankcast.queries import (
    cleaning,
    evaluation,
    exports,
    features,
    form,
    models,
    pages,
    panel,
    streams,
)
from rankcast.schemas import KINDS, PAIR_KEY, QUALI, RACE
from rankcast.session import build_session
from rankcast.sources.csv_files import write_csv
from rankcast.sources.tables import load, read_stream
from rankcast.sources.workspace import materialize
from rankcast.streaming.cleaning import IncrementalCleaning
from rankcast.streaming.fetches import FetchHealth, IncrementalExtraction
from rankcast.streaming.job import IncrementalJob
from rankcast.streaming.results import CurrentResults, LiveForm, LivePanel
from rankcast.streaming.scores import LiveScores

CommandHandler = Callable[[SparkSession, Namespace], None]

_QUERIES = {
    name: query
    for module in (
        pages,
        exports,
        cleaning,
        panel,
        form,
        features,
        evaluation,
        models,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Incremental jobs whose only input is a single stream, as (job class, source table).
_STREAMING_JOBS = {
    "fetch-health": (FetchHealth, "event_pages"),
    "form": (LiveForm, "race_results"),
    "results": (CurrentResults, "race_results"),
    "scores": (LiveScores, "past_forecasts"),
}


def settings_json(text: str) -> dict:
    """Parse a JSON object and validate that every key is a boosted-tree hyperparameter."""
    params = dict(json.loads(text))
    if unknown := sorted(params.keys() - Setting._fields):
        raise ArgumentTypeError(
            f"{', '.join(unknown)} not among {', '.join(Setting._fields)}"
        )
    return params


_OPTIONS = {
    "--calendar": {
        "required": True,
        "help": "Parquet table of events and their seasons",
    },
    "--pages": {"required": True, "help": "Parquet table of stored page fetches"},
    "--aliases": {"help": "table of header spellings (default: the built-in ones)"},
    "--url-pattern": {
        "default": racing.PAGE_URL,
        "help": "page address of an event and season",
    },
    "--quali": {"required": True, "help": "clean qualifying table, CSV or Parquet"},
    "--race": {"required": True, "help": "clean race table, CSV or Parquet"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "folder for the job's outputs"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--data": {
        "required": True,
        "help": "folder with a <name>.parquet for each input table",
    },
    "--kind": {"required": True, "choices": KINDS},
    "--kinds": {"nargs": "+", "choices": KINDS, "default": KINDS},
    "--layout": {
        "choices": ("extracted", "scraped", "wide", "exports"),
        "default": "extracted",
        "help": "the output of extract (default); rows with lists of headers and cells; "
        "one wide CSV table; or many CSV files, each with a header of its own",
    },
    "--wide": {
        "action": "store_true",
        "help": "write a column for every header spelling",
    },
    "--holdout": {
        "type": int,
        "default": racing.HOLDOUT_SEASON,
        "help": "season to forecast",
    },
    "--bleed": {
        "action": "store_true",
        "help": "let form run on from one entrant into the next",
    },
    "--fit-on-past": {
        "action": "store_true",
        "help": "medians and teams from training seasons",
    },
    "--setting": {
        "type": settings_json,
        "default": {},
        "help": 'JSON, as {"n_trees": 300}',
    },
    "--space": {
        "type": settings_json,
        "default": SEARCH_SPACE,
        "help": 'JSON, as {"max_depth": [3, 5]}; settings left out keep their default',
    },
    "--candidates": {"type": int, "default": N_CANDIDATES, "help": "settings to try"},
    "--folds": {"type": int, "default": N_FOLDS, "help": "expanding validation folds"},
    "--seed": {"type": int, "default": SEED},
    "--every": {
        "help": 'keep running at this interval, as "1 minute" (default: catch up and end)'
    },
    "--export": {"help": "after catching up, write the job's whole result here as CSV"},
    "job": {"choices": _STREAMING_JOBS},
    "name": {"choices": _QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
}
_PIPELINE_OPTIONS = "--calendar --pages --output --aliases --url-pattern"
_STREAMING_OPTIONS = "--output --every --export"
_SEARCH_OPTIONS = "--quali --race --output --space --candidates --folds --seed --bleed"

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rankcast").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except RankcastError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rankcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands: dict[str, tuple[CommandHandler, str]] = {
        "explore": (_explore, "--pages --output"),
        "extract": (
            _extract,
            "--calendar --pages --output --kinds --url-pattern --wide",
        ),
        "stack": (_stack, "--kind --input --output"),
        "clean": (_clean, "--kind --input --output --layout --aliases"),
        "audit": (_audit, "--quali --race --output"),
        "features": (_features, "--quali --race --output --bleed"),
        "form-history": (_form_history, "--quali --race --output"),
        "tune": (_tune, _SEARCH_OPTIONS),
        "backtest": (_backtest, f"{_SEARCH_OPTIONS} --holdout --fit-on-past"),
        "walk-forward": (_walk_forward, "--quali --race --output --setting"),
        "train": (_train, "--quali --race --model --setting --seed"),
        "forecast": (_forecast, "--quali --race --model --output"),
        "results": (_results, _PIPELINE_OPTIONS),
        "report": (_report, f"{_PIPELINE_OPTIONS} --holdout --setting"),
        "follow": (_follow, f"job --input {_STREAMING_OPTIONS}"),
        "follow-pages": (
            _follow_pages,
            f"--calendar --pages --url-pattern {_STREAMING_OPTIONS}",
        ),
        "follow-raw": (_follow_raw, f"--kind --input --aliases {_STREAMING_OPTIONS}"),
        "follow-sessions": (_follow_sessions, f"--quali --race {_STREAMING_OPTIONS}"),
        "query": (_query, "name --data --output"),
    }
    for name, (handler, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _explore(spark: SparkSession, args: Namespace) -> None:
    """List the tables in stored pages with their section headings and column headers."""
    publish(
        table_catalog(load(spark, args.pages, "event_pages")), args.output, "tables"
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract raw result rows from the pages of events in the calendar."""
    calendar_df = load(spark, args.calendar, "event_calendar")
    paths = {kind: f"{args.output}/raw_{kind}" for kind in args.kinds}
    extract(
        calendar_df,
        load(spark, args.pages, "event_pages"),
        paths,
        args.url_pattern,
        args.wide,
    )


def _stack(spark: SparkSession, args: Namespace) -> None:
    """Union CSV files with schema drift into one wide table and write a column report."""
    records_df = loading.load_export_files(spark, args.input, args.kind)
    columns_df = clean.write_unioned_exports(records_df, args.output, [args.kind])
    publish(columns_df.orderBy("union_pos"), args.output, f"columns_{args.kind}")


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Build the clean table for one session kind from its raw rows."""
    aliases = loading.load_aliases(spark, args.aliases)
    path = f"{args.output}/clean_{args.kind}"
    if args.layout == "extracted":
        raw_df = read_extracted(spark, args.input, args.kind)
        clean.write_clean_extracted(raw_df, aliases, args.kind, path)
    elif args.layout == "scraped":
        raw_df = load(spark, args.input, f"raw_{args.kind}")
        clean.write_clean_scraped(raw_df, aliases, args.kind, path)
    else:
        loader = (
            loading.load_wide_table
            if args.layout == "wide"
            else loading.load_export_files
        )
        records_df = loader(spark, args.input, args.kind)
        clean.write_clean_exports(records_df, aliases, args.output, [args.kind])


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run consistency checks on every race and quarantine suspect races' results for review."""
    review_races(**_clean_tables(spark, args), folder=args.output)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled feature table used for model training."""
    publish(
        Features.build(_load_panel(spark, args), bleed=args.bleed).table(),
        args.output,
        "features",
    )


def _form_history(spark: SparkSession, args: Namespace) -> None:
    """Store every result with its form features; later runs append only new seasons."""
    panel_df = materialize(_load_panel(spark, args))
    order_types = [dtype for _, dtype in panel_df.select(*PAIR_KEY).dtypes]
    history = FormHistory(spark, f"{args.output}/form_history", order_types)
    (latest_season,) = (
        panel_df.filter(HAS_RACE_KEY).selectExpr("coalesce(max(season), 0)").first()
    )
    history.create(panel_df, before=latest_season)
    history.catch_up(panel_df)


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the boosted-tree hyperparameters on all seasons."""
    feature_set = Features.build(_load_panel(spark, args), bleed=args.bleed)
    forecast.tune(feature_set, feature_set.labelled, _build_search(args), args.output)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Tune and fit on past seasons, then forecast and evaluate the holdout season."""
    fit_before = args.holdout if args.fit_on_past else None
    feature_set = Features.build(
        _load_panel(spark, args), fit_before=fit_before, bleed=args.bleed
    )
    forecast.backtest(feature_set, _build_search(args), args.output, args.holdout)


def _walk_forward(spark: SparkSession, args: Namespace) -> None:
    """Forecast and evaluate each season with a model trained on the preceding seasons."""
    feature_set = Features.build(_load_panel(spark, args))
    forecast.backtest_every_season(feature_set, args.output, Setting(**args.setting))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on all results and save it."""
    feature_set = Features.build(_load_panel(spark, args))
    Forecaster.fit(
        feature_set, feature_set.labelled, Setting(**args.setting), args.seed
    ).save(args.model)


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Use a saved model to forecast races that have qualifying data but no result."""
    model = Forecaster.load(spark, args.model)
    tables = _clean_tables(spark, args)
    path = f"{args.output}/forecasts"
    forecast.forecast_upcoming(
        model, **tables, panel=numeric_panel(**tables), path=path
    )


def _results(spark: SparkSession, args: Namespace) -> None:
    """Extract and clean qualifying and race results, resuming any interrupted run."""
    Pipeline(
        spark, args.calendar, args.pages, args.aliases, args.output, args.url_pattern
    ).results()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean and forecast, resuming any interrupted run."""
    paths = (args.calendar, args.pages, args.aliases, args.output)
    Pipeline(
        spark, *paths, args.url_pattern, args.holdout, Setting(**args.setting)
    ).report()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update fetch health, form, results or scores as Parquet files arrive."""
    job_cls, table = _STREAMING_JOBS[args.job]
    _run_streaming_job(
        job_cls(spark, args.output), read_stream(spark, args.input, table), args
    )


def _follow_pages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the raw results as page fetches arrive."""
    entries_df = expand_calendar(
        load(spark, args.calendar, "event_calendar"), args.url_pattern
    )
    job = IncrementalExtraction(entries_df, args.output)
    _run_streaming_job(job, read_stream(spark, args.pages, "event_pages"), args)


def _follow_raw(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a clean table as scraped rows arrive."""
    job = IncrementalCleaning(
        loading.load_aliases(spark, args.aliases), args.kind, args.output
    )
    _run_streaming_job(job, read_stream(spark, args.input, f"raw_{args.kind}"), args)


def _follow_sessions(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the panel as qualifying and race results arrive."""
    quali_df = read_stream(spark, args.quali, "quali_results")
    race_df = read_stream(spark, args.race, "race_results")
    _run_streaming_job(
        LivePanel(spark, args.output), LivePanel.source(quali_df, race_df), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables and write its result as CSV."""
    publish(_QUERIES[args.name](spark, args.data), args.output, args.name)


def _clean_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    paths = {QUALI: args.quali, RACE: args.race}
    return {kind: loading.load_clean(spark, path, kind) for kind, path in paths.items()}


def _load_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    return numeric_panel(**_clean_tables(spark, args))


def _build_search(args: Namespace) -> Search:
    return Search(args.space, args.candidates, args.folds, args.seed)


def _run_streaming_job(
    job: IncrementalJob, source_df: DataFrame, args: Namespace
) -> None:
    job.start(source_df, args.every).awaitTermination()
    if args.export:
        write_csv(job.result(), args.export)
