"""Command-line interface with one subcommand per job and options for input and output paths."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptide.plans import cumulative, live_ticks, option_chains, tick_history
from snaptide.plans.snapshots import Responses
from snaptide.plans.stores import (
    DEFAULT_NUM_SHARDS,
    CatalogStore,
    MarketStore,
    OptionStore,
)
from snaptide.plans.videos import upsert_videos
from snaptide.queries.registry import discover_queries
from snaptide.settings import CaptureWindow, Market, TitleRules
from snaptide.sinks.database import DATABASE_URL_KEY, Database
from snaptide.sources.datasets import read_dataset
from snaptide.sources.folders import read_whole_files
from snaptide.sources.tick_files import file_name_for_date
from snaptide.streaming import catalog, chains, quotes, ticks
from snaptide.streaming.runner import Progress, read_landing_stream

WAREHOUSE_URL_KEY = "spark.snaptide.warehouse.url"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

_STREAMING_JOBS = (
    "ticks",
    "fanout",
    "outages",
    "minute-bars",
    "distinct-ticks",
    "snapshots",
    "capture-match",
    "latest-quotes",
)

# Options without a default are required, unless a command registers them with a "?" suffix.
_OPTIONS = {
    "--store": {"help": "the folder that holds the job's tables and reports"},
    "--channels": {"help": "Parquet with the landed channel responses"},
    "--playlists": {"help": "Parquet with the landed playlist pages"},
    "--videos": {"help": "Parquet with the landed video responses"},
    "--pages": {"help": "Parquet with the polled quote pages"},
    "--ticks": {"help": "Parquet with symbol, datetime and value"},
    "--landing": {"help": "the folder that collectors write to"},
    "--holidays": {
        "default": None,
        "help": "Parquet with the market's holidays; none if left out",
    },
    "--published": {
        "default": None,
        "help": "where snapshots are published, if not in the store",
    },
    "--archive": {
        "default": None,
        "help": "where tick files are archived, if not in the store",
    },
    "--run-date": {"type": date.fromisoformat, "help": "the staged day to merge"},
    "--date": {"type": date.fromisoformat, "help": "the one day to work on"},
    "--rules": {
        "default": TitleRules(),
        "type": lambda path: TitleRules.from_json(
            Path(path).read_text(encoding="utf-8")
        ),
        "help": "a JSON file with your own title rules",
    },
    "--shards": {
        "default": DEFAULT_NUM_SHARDS,
        "type": int,
        "help": "into how many buckets the store cuts channels and videos",
    },
    "--files": {
        "nargs": "+",
        "help": "the names of the files to load, for every symbol",
    },
    "--zone": {"default": Market.zone, "help": "the local time zone"},
    "--opens": {
        "default": Market.opens,
        "type": time.fromisoformat,
        "help": "the opening bell",
    },
    "--closes": {
        "default": Market.closes,
        "type": time.fromisoformat,
        "help": "the closing bell",
    },
    "--strict": {
        "default": False,
        "action": "store_true",
        "help": "fail if a poll has no tick",
    },
    "--keep-repeats": {
        "default": False,
        "action": "store_true",
        "help": "append all rows, even archived ones",
    },
    "--job": {"choices": _STREAMING_JOBS, "help": "the streaming job"},
    "--every": {
        "default": None,
        "help": "keep running at an interval such as '1 minute'",
    },
    "--name": {"help": "the query's name"},
    "--data": {"help": "the folder that holds the datasets as NAME.parquet"},
    "--output": {
        "default": None,
        "help": "a new folder for the result; without it, the first rows are shown",
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the session configured by ``spark-submit``, or in a local session."""
    parser = argparse.ArgumentParser(prog="snaptide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option_spec in options:
            option = option_spec.removesuffix("?")
            is_required = option == option_spec and "default" not in _OPTIONS[option]
            subparser.add_argument(option, required=is_required, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snaptide").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName("snaptide")
        .config("spark.ui.enabled", "false")
        .getOrCreate(),
        args,
    )


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command(
    "--channels",
    "--playlists",
    "--videos",
    "--store",
    "--shards",
    "--published",
    "--zone",
    "--rules",
    "--date?",
)
def catalog_daily(spark: SparkSession, args: Arguments) -> None:
    """Build snapshots from landed API responses and merge the new days into the cumulative table."""
    responses = Responses(
        read_dataset(spark, args.channels, "channel_responses"),
        read_dataset(spark, args.playlists, "playlist_pages"),
        read_dataset(spark, args.videos, "video_responses"),
    )
    cumulative.run_daily(
        responses,
        _build_catalog_store(spark, args),
        args.rules,
        CaptureWindow(args.zone),
        args.date,
    )


@_register_command("--store", "--shards", "--run-date", "--rules")
def catalog_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge one staged day into the cumulative table."""
    cumulative.advance(_build_catalog_store(spark, args), args.run_date, args.rules)


@_register_command("--landing?", "--store", "--shards", "--rules")
def catalog_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the cumulative table from LANDING/snapshots, defaulting to the nightly job's snapshot files."""
    cumulative.replay_folder(
        args.landing or args.store, _build_catalog_store(spark, args), args.rules
    )


@_register_command("--landing", "--store", "--shards", "--rules")
def catalog_repair(spark: SparkSession, args: Arguments) -> None:
    """Load late-arriving files from LANDING/snapshots/CHANNEL/NAME and repair subsequent days."""
    cumulative.replay_folder(
        args.landing, _build_catalog_store(spark, args), args.rules
    )


@_register_command("--store", "--shards")
def catalog_mend(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the cumulative table and sort or restore its history arrays."""
    cumulative.mend_table(_build_catalog_store(spark, args))


@_register_command("--store", "--shards", "--rules")
def catalog_relabel(spark: SparkSession, args: Arguments) -> None:
    """Apply title rules to the whole cumulative table."""
    cumulative.refresh_labels(_build_catalog_store(spark, args), args.rules)


@_register_command("--videos", "--store", "--shards", "--zone")
def video_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert video responses into the video table, keyed by id."""
    upsert_videos(
        read_dataset(spark, args.videos, "video_responses"),
        _build_catalog_store(spark, args),
        args.zone,
    )


@_register_command(
    "--pages", "--holidays", "--landing?", "--store", "--zone", "--opens", "--closes"
)
def tick_ingest(spark: SparkSession, args: Arguments) -> None:
    """Append ticks from polled pages to the tick table and to daily CSVs in LANDING/ticks or the store."""
    pages_df = read_dataset(spark, args.pages, "quote_pages")
    live_ticks.ingest_ticks(
        pages_df,
        _read_holidays(spark, args),
        _build_market_store(spark, args),
        _build_market(args),
    )


@_register_command(
    "--pages", "--holidays", "--store", "--zone", "--opens", "--closes", "--strict"
)
def warehouse_load(spark: SparkSession, args: Arguments) -> None:
    """Append ticks from polled pages to the warehouse and record polls that produced no tick."""
    pages_df = read_dataset(spark, args.pages, "quote_pages")
    store = _build_market_store(spark, args)
    live_ticks.load_warehouse(
        pages_df,
        _read_holidays(spark, args),
        store,
        _build_market(args),
        strict=args.strict,
    )


@_register_command("--date", "--landing?", "--store", "--archive")
def tick_close(spark: SparkSession, args: Arguments) -> None:
    """Archive one day's files from LANDING/ticks or the store, and load them into the tick table."""
    tick_history.close_day(args.date, _build_market_store(spark, args))


@_register_command("--landing?", "--files", "--store")
def tick_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the tick table from the specified daily files in LANDING/ticks or the store."""
    store = _build_market_store(spark, args)
    tick_history.backfill_ticks(
        tick_history.open_daily_files(store, args.files).lines(), args.files, store
    )


@_register_command("--landing?", "--store", "--archive", "--keep-repeats", "--date?")
def tick_archive(spark: SparkSession, args: Arguments) -> None:
    """Merge the daily files in LANDING/ticks or the store into their archived copies."""
    store = _build_market_store(spark, args)
    job = (
        tick_history.append_to_archive
        if args.keep_repeats
        else tick_history.merge_into_archive
    )
    job(
        tick_history.open_daily_files(
            store, args.date and [file_name_for_date(args.date)]
        ).lines(),
        store,
    )


@_register_command("--landing?", "--store")
def tick_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the daily files in LANDING/ticks or the store into the tick table keyed by symbol and time."""
    store = _build_market_store(spark, args)
    tick_history.upsert_ticks(tick_history.open_daily_files(store).lines(), store)


@_register_command("--ticks", "--holidays", "--store", "--zone", "--opens", "--closes")
def tick_cleanup(spark: SparkSession, args: Arguments) -> None:
    """Split ticks into a clean table and a quarantine table."""
    ticks_df = read_dataset(spark, args.ticks, "ticks")
    tick_history.clean_up(
        ticks_df,
        _read_holidays(spark, args),
        _build_market_store(spark, args),
        _build_market(args),
    )


@_register_command("--ticks")
def tick_export(spark: SparkSession, args: Arguments) -> None:
    """Export ticks to the JDBC database configured for the session and verify the result."""
    database = Database.of_session(spark)
    if database is None:
        raise SystemExit(f"Set {DATABASE_URL_KEY} to the JDBC URL of the database.")
    tick_history.export_ticks(read_dataset(spark, args.ticks, "ticks"), database)


@_register_command("--landing", "--store", "--zone")
def chain_archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the scheduled downloads at LANDING/chains/SYMBOL/EXPIRY/NAME."""
    files_df = read_whole_files(spark, args.landing, "chains")
    option_chains.archive_chains(
        files_df, OptionStore(spark, args.store), Market(args.zone)
    )


@_register_command("--landing", "--store")
def chain_quotes(spark: SparkSession, args: Arguments) -> None:
    """Parse the downloads at LANDING/chains/SYMBOL/EXPIRY/NAME into the typed quotes table."""
    option_chains.load_quotes(
        read_whole_files(spark, args.landing, "chains"), OptionStore(spark, args.store)
    )


@_register_command(
    *("--job", "--landing", "--store", "--shards", "--archive", "--every"),
    *("--holidays", "--zone", "--opens", "--closes", "--rules"),
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files from LANDING/snapshots or LANDING/chains, or Parquet files from LANDING/DATASET."""
    _start_stream(
        spark, args, Progress(f"{args.store}/progress/{args.job}", args.every)
    ).awaitTermination()


@_register_command("--name", "--data", "--output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of datasets."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query {args.name}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _start_stream(
    spark: SparkSession, args: Arguments, stream_config: Progress
) -> StreamingQuery:
    def read_stream(dataset: str) -> DataFrame:
        return read_landing_stream(spark, f"{args.landing}/{dataset}", dataset)

    store = _build_market_store(spark, args)
    market = _build_market(args)
    match args.job:
        case "ticks":
            return quotes.start_tick_ingest(
                read_stream("quote_pages"),
                _read_holidays(spark, args),
                store,
                stream_config,
                market,
            )
        case "fanout":
            return quotes.start_tick_fanout(
                read_stream("quote_pages"),
                _read_holidays(spark, args),
                store,
                stream_config,
                market,
            )
        case "outages":
            return quotes.start_outage_watch(
                read_stream("quote_pages"), store, stream_config
            )
        case "minute-bars":
            return ticks.start_minute_bars(
                read_stream("ticks"), store, stream_config, market
            )
        case "distinct-ticks":
            return ticks.start_distinct_ticks(
                read_stream("ticks"), store, stream_config
            )
        case "snapshots":
            return catalog.start_snapshot_file_stream(
                args.landing,
                _build_catalog_store(spark, args),
                stream_config,
                args.rules,
            )
        case "capture-match":
            pages_df = read_stream("playlist_pages")
            videos_df = read_stream("video_responses")
            return catalog.start_capture_match(
                pages_df,
                videos_df,
                _build_catalog_store(spark, args),
                stream_config,
                args.zone,
            )
        case _:
            files_df = read_whole_files(spark, args.landing, "chains", stream=True)
            return chains.start_latest_quotes(
                files_df, OptionStore(spark, args.store), stream_config
            )


def _build_market(args: Arguments) -> Market:
    return Market(
        args.zone,
        args.opens,
        args.closes,
        poll_hours=(args.opens.hour, args.closes.hour),
    )


def _build_catalog_store(spark: SparkSession, args: Arguments) -> CatalogStore:
    return CatalogStore(
        spark, args.store, getattr(args, "published", None), args.shards
    )


def _build_market_store(spark: SparkSession, args: Arguments) -> MarketStore:
    database = Database.of_session(spark)
    warehouse = Database.of_session(spark, WAREHOUSE_URL_KEY, has_indexes=False)
    # For streaming jobs, LANDING/ticks holds the Parquet source files rather than daily CSVs.
    landing_dir = None if args.run is stream else getattr(args, "landing", None)
    daily_files_dir = landing_dir and f"{landing_dir}/ticks"
    return MarketStore(
        spark,
        args.store,
        getattr(args, "archive", None),
        database,
        warehouse,
        daily_files_dir,
    )


def _read_holidays(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.holidays is None:
        return spark.sql("SELECT CAST(NULL AS DATE) AS holiday_date WHERE false")
    return read_dataset(spark, args.holidays, "market_holidays")
