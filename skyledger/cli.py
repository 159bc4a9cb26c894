"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.operators import forecasting
from skyledger.operators.classifier import NetworkSettings
from skyledger.operators.series_training import ForecastSettings
from skyledger.operators.star import Star
from skyledger.plans.collect import live, neo, news, weather
from skyledger.plans.lake.backfill import import_neo_dumps, import_news_dumps
from skyledger.plans.lake.reconciliation import reconcile
from skyledger.plans.lake.triage import triage_faults
from skyledger.plans.neo.catalogue import StoredCatalogue
from skyledger.plans.neo.positions import earth_centred_positions, solar_positions
from skyledger.plans.neo.records import (
    IMPORT_RULES,
    SCHEDULED_RULES,
    with_record_arrival,
)
from skyledger.plans.neo.star import load_records
from skyledger.plans.news.entries import with_entry_arrival
from skyledger.plans.news.numbered_warehouse import append_facts
from skyledger.plans.news.star import NEWS_STAR, STORY, load_items
from skyledger.plans.threat import model
from skyledger.plans.warehouse import landed, publish, recovery, refresh, repair, upkeep
from skyledger.plans.weather.feeds import FEEDS
from skyledger.plans.weather.series import SERIES_KEY, build_long_series
from skyledger.plans.weather.star import load_snapshots
from skyledger.schemas import RESPONSE_LOGS, STAR_INPUTS, STORED_NEWS_TABLES
from skyledger.session import build_session
from skyledger.sources.database import Database
from skyledger.sources.tables import (
    read_scorer,
    read_repartitioned,
    read_table,
    stream_table,
)
from skyledger.sources.web import WebService
from skyledger.streaming import neo as neo_streams
from skyledger.streaming import news as news_streams
from skyledger.streaming import star_loads
from skyledger.streaming import weather as weather_streams

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}
_QUERY_PACKAGES = (
    "plans.collect",
    "plans.lake",
    "plans.neo",
    "plans.news",
    "plans.weather",
    "plans.warehouse",
    "plans.threat",
    "plans.forecast",
    "streaming",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to ``--output`` when set; otherwise show its first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = options.job(build_session(options.master), options)
    if result is None:
        return
    if getattr(options, "output", None):
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each builds a DataFrame from a data directory."""
    modules = (
        import_module(f"skyledger.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _option(flag: str, **kwargs: Any) -> Option:
    return flag, kwargs


_DATA = _option("--data", required=True, help="folder with the input tables")
_LANDING = _option("--landing", required=True, help="folder for the JSON snapshots")
_WAREHOUSE = _option("--warehouse", required=True, help="folder for the stars")
_FOLDER = _option("--folder", required=True, help="folder for the job's own tables")
_MODEL = _option("--model", required=True, help="folder for the saved model")
_OUTPUT = _option("--output", help="new Parquet folder for the result")
_RAW_FILES = _option(
    "--raw-files", help="landing folder of JSON files to use for lake_files"
)
_DUMPS = _option("path", help="JSON file, folder or pattern")
_STAR = _option("star", choices=list(refresh.STARS))
_SINCE = _option("--since", type=int, default=-1, help="last load seen, from 0")
_BACKFILL = _option(
    "--backfill", action="store_true", help="land everything, not only what is recent"
)
_SERVICE = (
    _option("--connections", type=int, default=WebService.connections),
    _option("--requests-per-hour", type=float, help="quota that all connections share"),
    _option("--max-attempts", type=int, default=WebService.max_attempts),
    _option(
        "--run-at",
        type=datetime.fromisoformat,
        help="time of the run, which names its snapshot; default now",
    ),
)


@_register_command(
    "query",
    _option(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    ),
    _DATA,
    _OUTPUT,
)
def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query or report."""
    return discover_queries()[options.name](spark, options.data)


@_register_command(
    "collect-neo",
    _DATA,
    _LANDING,
    _BACKFILL,
    _option("--first-page", type=int, default=neo.DAILY_PAGES[0]),
    _option("--last-page", type=int, default=neo.DAILY_PAGES[-1]),
)
def _collect_neo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest asteroid records from logged catalogue responses into the landing zone."""
    responses = read_repartitioned(spark, options.data, "neo_pages")
    if options.backfill:
        neo.collect_backfill(responses, options.landing)
    else:
        neo.collect_daily(
            responses, options.landing, range(options.first_page, options.last_page + 1)
        )


@_register_command(
    "collect-news",
    _DATA,
    _LANDING,
    _BACKFILL,
    _option("--hours", type=int, default=news.LOOKBACK_HOURS),
)
def _collect_news(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest news items from logged page responses into the landing zone."""
    responses = read_table(spark, options.data, "news_pages")
    if options.backfill:
        news.collect_backfill(responses, options.landing)
    else:
        news.collect_recent(responses, options.landing, options.hours)


@_register_command("collect-weather", _DATA, _LANDING)
def _collect_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest weather snapshots from logged feed responses into the landing zone."""
    weather.collect_snapshots(
        read_table(spark, options.data, "weather_responses"), options.landing
    )


@_register_command(
    "fetch-neo",
    _option("--url", required=True, help="address with {page_no}"),
    _LANDING,
    _BACKFILL,
    *_SERVICE,
)
def _fetch_neo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch asteroid records from the live catalogue API into the landing zone."""
    runs = _build_run_df(spark, options)
    return live.collect_asteroids(
        _build_web_service(options),
        options.url,
        runs,
        options.landing,
        options.backfill,
    )


@_register_command(
    "fetch-news",
    _option(
        "--url",
        required=True,
        help="address of a first page, with {category} and perhaps {since}",
    ),
    _option("--categories", nargs="+", default=list(live.NEWS_CATEGORIES)),
    _LANDING,
    _BACKFILL,
    *_SERVICE,
)
def _fetch_news(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch news items from the live API into the landing zone."""
    runs = _build_run_df(spark, options).withColumn(
        "category", F.explode(F.lit(options.categories))
    )
    return live.collect_news(
        _build_web_service(options),
        options.url,
        runs,
        options.landing,
        options.backfill,
    )


@_register_command(
    "fetch-weather",
    *(
        _option(
            f"--{feed.name}-url",
            required=True,
            help="address, perhaps with {station_id}",
        )
        for feed in FEEDS
    ),
    _option("--stations", nargs="+", type=int, default=[0]),
    _LANDING,
    *_SERVICE,
)
def _fetch_weather(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch weather snapshots from the live feeds into the landing zone."""
    runs = _build_run_df(spark, options).withColumn(
        "station_id", F.explode(F.lit(options.stations).cast("array<bigint>"))
    )
    urls = {feed.name: getattr(options, f"{feed.name}_url") for feed in FEEDS}
    return live.collect_weather(
        _build_web_service(options), urls, runs, options.landing
    )


@_register_command("import", _STAR, _DATA, _WAREHOUSE)
def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a star schema from its input table and report row counts per table."""
    input_df = read_repartitioned(spark, options.data, STAR_INPUTS[options.star])
    if options.star == "neo":
        return load_records(
            with_record_arrival(input_df), options.warehouse
        ).row_counts()
    if options.star == "news":
        return load_items(
            with_entry_arrival(input_df),
            read_scorer(spark, options.data),
            options.warehouse,
        ).row_counts()
    return load_snapshots(input_df, options.warehouse).row_counts()


@_register_command("import-dump", _DUMPS, _WAREHOUSE)
def _import_dump(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import arbitrarily large JSON arrays of asteroid records and report the star schema's row counts."""
    return import_neo_dumps(spark, options.path, options.warehouse).row_counts()


@_register_command("import-news-dump", _DUMPS, _DATA, _WAREHOUSE)
def _import_news_dump(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import arbitrarily large JSON dumps of news items and report the star schema's row counts."""
    return import_news_dumps(
        spark, options.path, read_scorer(spark, options.data), options.warehouse
    ).row_counts()


@_register_command("load", _STAR, _DATA, _WAREHOUSE, _RAW_FILES)
def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load pending raw documents into a star schema and report the new load journal entries."""
    files = options.raw_files or stream_table(spark, options.data, "lake_files")
    star = _get_star(spark, options)
    last_load = star.last_load()
    if options.star == "neo":
        star_loads.load_neo_documents(files, options.warehouse)
    elif options.star == "news":
        star_loads.load_news_documents(
            files, read_scorer(spark, options.data), options.warehouse
        )
    else:
        star_loads.load_weather_documents(files, options.warehouse)
    return star.journal.read(last_load)


@_register_command("journal", _STAR, _WAREHOUSE, _SINCE, _OUTPUT)
def _journal(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a star schema's load history: completion time, attempt count and fact rows added."""
    return _get_star(spark, options).journal.read(options.since)


@_register_command(
    "export",
    _STAR,
    _WAREHOUSE,
    _option("--as-of", type=int, help="a load's number; default the last"),
    _OUTPUT,
)
def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export facts joined to their dimensions as of a completed load, even while another load is running."""
    star = _get_star(spark, options)
    return star.view(star.last_load() if options.as_of is None else options.as_of)


@_register_command(
    "triage",
    _WAREHOUSE,
    _option("--data", help="folder with lake_files, unless raw files were loaded"),
    _OUTPUT,
)
def _triage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the quarantine errors for each loaded file and whether a later version of the file resolved them."""
    files = read_table(spark, options.data, "lake_files") if options.data else None
    return triage_faults(spark, options.warehouse, files)


@_register_command(
    "recover-neo",
    _WAREHOUSE,
    _option(
        "--scheduled",
        action="store_true",
        help="keep missing values null, as load does, instead of 0",
    ),
    _OUTPUT,
)
def _recover_neo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reprocess quarantined asteroid records with fixable formatting errors and list those that remain."""
    return recovery.recover_records(
        spark, options.warehouse, SCHEDULED_RULES if options.scheduled else IMPORT_RULES
    )


@_register_command("recover-news", _DATA, _WAREHOUSE, _OUTPUT)
def _recover_news(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reprocess quarantined news items with fixable publication timestamps and list those that remain."""
    return recovery.recover_items(
        spark, read_scorer(spark, options.data), options.warehouse
    )


@_register_command("reconcile", _DATA, _WAREHOUSE, _RAW_FILES, _OUTPUT)
def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load pending raw documents, then reconcile every file against the warehouse; fail on silent data loss."""
    pending_files = options.raw_files or stream_table(spark, options.data, "lake_files")
    star_loads.load_all_documents(
        spark, pending_files, read_scorer(spark, options.data), options.warehouse
    )
    return reconcile(
        spark,
        options.raw_files or read_table(spark, options.data, "lake_files"),
        options.warehouse,
    )


@_register_command("news-changes", _WAREHOUSE, _SINCE, _OUTPUT)
def _news_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List news stories that were inserted, updated or gained fact rows since the given load."""
    return Star(spark, options.warehouse, NEWS_STAR).changes(STORY, options.since)


@_register_command("refresh", _DATA, _WAREHOUSE)
def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import and verify all three star schemas."""
    inputs = (
        read_repartitioned(spark, options.data, name) for name in STAR_INPUTS.values()
    )
    return refresh.refresh(*inputs, read_scorer(spark, options.data), options.warehouse)


@_register_command("load-landed", _DATA, _LANDING, _WAREHOUSE)
def _load_landed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the snapshots that the collectors have written or replaced since the last load."""
    return landed.load_landed(
        spark, read_scorer(spark, options.data), options.landing, options.warehouse
    )


@_register_command("collect-and-load", _DATA, _LANDING, _WAREHOUSE)
def _collect_and_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest the three response logs and load the star schemas from the landed snapshots."""
    landed.collect_all(
        *(read_repartitioned(spark, options.data, name) for name in RESPONSE_LOGS),
        options.landing,
    )
    return _load_landed(spark, options)


@_register_command("compact", _STAR, _WAREHOUSE)
def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a star schema's tables into fewer files and list the directories that can then be expired."""
    print(*upkeep.compact(_get_star(spark, options)), sep="\n")


@_register_command("expirable", _STAR, _WAREHOUSE)
def _expirable(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a star schema's superseded or incomplete directories without rewriting any data."""
    print(*upkeep.expirable(_get_star(spark, options)), sep="\n")


@_register_command("storage", _STAR, _WAREHOUSE, _OUTPUT)
def _storage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the count and size of active and expirable files for each table in a star schema."""
    return upkeep.storage(_get_star(spark, options))


@_register_command("superseded-snapshots", _LANDING)
def _superseded_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """List landing directories that can be expired because all their snapshots have been superseded."""
    datasets = neo.DAILY, neo.BACKFILL, news.RECENT, news.BACKFILL, weather.DAILY
    print(
        *(
            path
            for dataset in datasets
            for path in dataset.superseded(spark, options.landing)
        ),
        sep="\n",
    )


@_register_command("verify", _STAR, _WAREHOUSE)
def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a star schema's key uniqueness and referential integrity; fail on any violation."""
    return refresh.verify(_get_star(spark, options)).row_counts()


@_register_command(
    "publish",
    _STAR,
    _WAREHOUSE,
    _option("--jdbc-url", required=True),
    _option(
        "--properties",
        type=Path,
        help="file of name=value lines for the connection, such as user and password",
    ),
    _option("--connections", type=int, default=Database.connections),
)
def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a star schema to a relational database over JDBC, inserting missing rows."""
    lines = options.properties.read_text().splitlines() if options.properties else []
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    database = Database(spark, options.jdbc_url, properties, options.connections)
    publish.publish_star(_get_star(spark, options), database)


@_register_command("merge-catalogue", _DATA, _FOLDER)
def _merge_catalogue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert asteroid records into the stored current-state catalogue."""
    StoredCatalogue(spark, options.folder).merge(
        read_table(spark, options.data, "neo_records")
    )


@_register_command("append-news", _DATA, _FOLDER, _OUTPUT)
def _append_news(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append news entries to a warehouse export that uses its own numeric ids."""
    existing_tables = (
        read_table(spark, options.data, name) for name in STORED_NEWS_TABLES
    )
    items = read_table(spark, options.data, "news_items")
    return append_facts(
        items, read_scorer(spark, options.data), *existing_tables, options.folder
    )


@_register_command("repair-news", _DATA, _FOLDER, _OUTPUT)
def _repair_news(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild a news warehouse export without duplicates, orphaned rows or stale scores."""
    existing_tables = (
        read_table(spark, options.data, name) for name in STORED_NEWS_TABLES
    )
    return repair.repair_warehouse(
        *existing_tables, read_scorer(spark, options.data), options.folder
    )


@_register_command(
    "stream",
    _option(
        "stream",
        choices=[
            "readings",
            "latest-readings",
            "radiation-alerts",
            "sentiment",
            "hazard-changes",
        ],
    ),
    _DATA,
    _FOLDER,
)
def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the pending input files and update its output table."""
    if options.stream == "sentiment":
        items = stream_table(spark, options.data, "news_items")
        return news_streams.sentiment_windows(
            items, read_scorer(spark, options.data), options.folder
        )
    if options.stream == "hazard-changes":
        return neo_streams.hazard_changes(
            stream_table(spark, options.data, "neo_records"), options.folder
        )
    weather_jobs = {
        "readings": weather_streams.deduplicate_readings,
        "latest-readings": weather_streams.latest_readings,
        "radiation-alerts": weather_streams.radiation_alerts,
    }
    return weather_jobs[options.stream](
        stream_table(spark, options.data, "weather_snapshots"), options.folder
    )


@_register_command(
    "train-threat",
    _DATA,
    _MODEL,
    _OUTPUT,
    _option(
        "--passes",
        type=int,
        help="fit all training rows for this many passes instead of stopping early",
    ),
)
def _train_threat(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and save the threat classifier, then evaluate it on the held-out asteroids."""
    records = read_table(spark, options.data, "neo_records")
    settings = (
        NetworkSettings(max_passes=options.passes, validation_share=0)
        if options.passes
        else NetworkSettings()
    )
    return model.evaluate_thresholds(model.train(records, options.model, settings))


@_register_command("score-threat", _DATA, _MODEL, _OUTPUT)
def _score_threat(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score every asteroid record with the saved threat classifier."""
    return model.label_records(
        read_table(spark, options.data, "neo_records"), options.model
    )


@_register_command("stream-threat", _DATA, _MODEL, _FOLDER)
def _stream_threat(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the records in pending asteroid documents with the saved threat classifier."""
    return neo_streams.score_documents(
        stream_table(spark, options.data, "lake_files"), options.model, options.folder
    )


@_register_command(
    "positions",
    _DATA,
    _OUTPUT,
    _option("--at", type=datetime.fromisoformat, help="UTC time; default now"),
    _option(
        "--earth-centred",
        action="store_true",
        help="use the convention of older reports",
    ),
)
def _positions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute the position of every asteroid at a given time."""
    position_fn = earth_centred_positions if options.earth_centred else solar_positions
    return position_fn(
        read_table(spark, options.data, "neo_records"),
        options.at or datetime.now(timezone.utc),
    )


@_register_command(
    "forecast",
    _DATA,
    _MODEL,
    _OUTPUT,
    _option("--horizon", type=int, default=50),
    *(
        _option(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )
        for field in fields(ForecastSettings)
    ),
)
def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save one model per station and weather series, then generate forecasts."""
    settings_kwargs = {
        field.name: getattr(options, field.name) for field in fields(ForecastSettings)
    }
    series_df = build_long_series(read_table(spark, options.data, "weather_snapshots"))
    models = forecasting.fit_models(
        series_df, SERIES_KEY, ForecastSettings(**settings_kwargs), options.model
    )
    return forecasting.forecast(models, SERIES_KEY, options.horizon)


def _get_star(spark: SparkSession, options: argparse.Namespace) -> Star:
    return Star(spark, options.warehouse, refresh.STARS[options.star])


def _build_web_service(options: argparse.Namespace) -> WebService:
    return WebService(
        connections=options.connections,
        requests_per_hour=options.requests_per_hour,
        max_attempts=options.max_attempts,
    )


def _build_run_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a single-row run DataFrame. Its id is the run time in epoch seconds, so a rerun replaces its snapshot."""
    run_at = timestamp_literal(options.run_at or datetime.now(timezone.utc))
    return spark.sql(f"SELECT unix_seconds({run_at}) AS run_id, {run_at} AS run_at")
