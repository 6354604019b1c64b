"""Queries that load, archive, reconcile and clean stored ticks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, count_if, lit

from snaptide.operators.market import files, quality
from snaptide.plans import tick_history
from snaptide.plans.live_ticks import ingest_ticks
from snaptide.plans.stores import MarketStore
from snaptide.queries.market._inputs import create_empty_store, read_pages_and_holidays
from snaptide.sinks.database import Database
from snaptide.sinks.folders import write_files
from snaptide.sources import tick_files
from snaptide.sources.datasets import load
from snaptide.streaming.replay import replay
from snaptide.streaming.ticks import start_distinct_ticks

# Files covering the live ingestion outage.
BACKFILL_FILES = tuple(
    tick_files.weekday_file_names(date(2025, 2, 3), date(2025, 2, 13))
)

DAYS_TO_CLOSE = (date(2025, 1, 14), date(2025, 1, 31))

_FILE_ROW_COLUMNS = ("symbol", "file_name", "datetime", "value")


def manifest_scan(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = BACKFILL_FILES
) -> DataFrame:
    """Return the lines of the listed tick files, skipping missing files."""
    return files.listed_lines(load(spark, data_dir, "tick_lines"), file_names)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line of the tick files with its timestamp, which is null if unparseable."""
    validated_lines = tick_files.validate_lines(load(spark, data_dir, "tick_lines"))
    return validated_lines.filter("is_data").select(*files.FILE, "line", "datetime")


def drop_invalid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all tick files, keeping only rows with both a timestamp and a value."""
    return tick_files.parse_valid_rows(load(spark, data_dir, "tick_lines"))


def tick_backfill(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = BACKFILL_FILES
) -> DataFrame:
    """Backfill the tick table from the listed files and return the inserted rows."""
    store = create_empty_store(spark)
    tick_history.backfill_ticks(load(spark, data_dir, "tick_lines"), file_names, store)
    return store.ticks.read().select(*_FILE_ROW_COLUMNS)


def tick_file_load_counts(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = BACKFILL_FILES
) -> DataFrame:
    """Return whether each listed file exists and how many of its lines would be loaded or rejected."""
    lines = load(spark, data_dir, "tick_lines")
    return files.load_counts(tick_files.validate_lines(lines), lines, file_names)


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local files that would fill gaps in the tick table, to determine which files to backfill."""
    inputs = (
        load(spark, data_dir, name)
        for name in ("tick_lines", "ticks", "market_holidays")
    )
    return files.recoverable_minutes(*inputs)


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rows for each local file, returning zero if it has no archived copy."""
    local_files = load(spark, data_dir, "tick_lines").select(*files.FILE).distinct()
    archived_df = _create_store_with_archive(spark, data_dir).archive.read_near(
        local_files
    )
    row_counts = archived_df.groupBy(*files.FILE).agg(count("*").alias("archived_rows"))
    return local_files.join(row_counts, files.FILE, "left").fillna({"archived_rows": 0})


def union_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived and local rows by column name, keeping duplicates."""
    return load(spark, data_dir, "tick_archive").unionByName(
        tick_files.parse_data_rows(load(spark, data_dir, "tick_lines"))
    )


def tick_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the local rows that are missing from the archive and return the updated archive."""
    store = _create_store_with_archive(spark, data_dir)
    tick_history.merge_into_archive(load(spark, data_dir, "tick_lines"), store)
    return store.archive.read()


def tick_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all local rows to the archive without deduplicating, then count the copies of each row."""
    store = _create_store_with_archive(spark, data_dir)
    tick_history.append_to_archive(load(spark, data_dir, "tick_lines"), store)
    return (
        store.archive.read().groupBy(*_FILE_ROW_COLUMNS).agg(count("*").alias("copies"))
    )


def tick_day_close(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DAYS_TO_CLOSE
) -> DataFrame:
    """Run the end-of-day close on the poller's files and count each row's copies in the archive and tick table."""
    poller_store = create_empty_store(spark)
    ingest_ticks(*read_pages_and_holidays(spark, data_dir), poller_store)
    daily_files_path = poller_store.daily_files.path
    lines = load(spark, data_dir, "tick_lines")
    write_files(
        lines, daily_files_path, concat_ws("/", *files.FILE), concat("line", lit("\n"))
    )

    store = _create_store_with_archive(spark, data_dir, daily_files=daily_files_path)
    for day in days:
        tick_history.close_day(day, store)
    archived_df, loaded_df = (
        table.read().select(*_FILE_ROW_COLUMNS)
        for table in (store.archive, store.ticks)
    )
    combined_df = archived_df.withColumn("is_loaded", lit(False)).unionByName(
        loaded_df.withColumn("is_loaded", lit(True))
    )
    return combined_df.groupBy(*_FILE_ROW_COLUMNS).agg(
        count_if(~col("is_loaded")).alias("archived_copies"),
        count_if("is_loaded").alias("loaded_copies"),
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each local file against its archived copy and the tick table."""
    return files.reconcile(
        *(
            load(spark, data_dir, name)
            for name in ("tick_lines", "tick_archive", "ticks")
        )
    )


def tick_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks from the local files by symbol and timestamp, and return each tick with its merge outcome."""
    store = create_empty_store(spark)
    tick_history.create_keyed_ticks(load(spark, data_dir, "ticks"), store)
    tick_history.upsert_ticks(load(spark, data_dir, "tick_lines"), store)
    return store.keyed_ticks.read().drop("trade_date")


def tick_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ticks into clean and quarantine tables and return each distinct tick with its validation result."""
    store = create_empty_store(spark)
    tick_history.clean_up(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "market_holidays"), store
    )
    clean_df = store.clean_ticks.read().withColumn("verdict", lit("kept"))
    return clean_df.unionByName(store.quarantine.read()).drop("trade_date")


def tick_database_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export ticks to a relational database and return the verified daily totals.

    ``database`` defaults to the session's database or, in local mode, an embedded one.
    """
    target = database or Database.of_session(spark) or Database.embedded(spark)
    return tick_history.export_ticks(load(spark, data_dir, "ticks"), target)


def stream_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks as a stream and return the deduplicated result."""
    store = create_empty_store(spark)
    replay(
        {"ticks": load(spark, data_dir, "ticks")},
        partial(start_distinct_ticks, store=store),
    )
    return store.distinct_ticks.read().drop("minute_no")


def session_coverage(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 30),
    end_date: date = date(2025, 2, 14),
) -> DataFrame:
    """Compute tick coverage and the longest gap for each trading day."""
    return quality.coverage(
        load(spark, data_dir, "ticks"),
        load(spark, data_dir, "market_holidays"),
        start_date,
        end_date,
    )


def holiday_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the holiday calendar against observed prices for each date that has ticks."""
    return quality.audit_calendar(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "market_holidays")
    )


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of stale quotes, where the feed repeated the same price."""
    return quality.frozen_runs(load(spark, data_dir, "ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks that are outliers relative to neighboring prices, such as decimal point errors."""
    return quality.spikes(load(spark, data_dir, "ticks"))


def _create_store_with_archive(
    spark: SparkSession, data_dir: str, daily_files: str | None = None
) -> MarketStore:
    store = create_empty_store(spark, daily_files=daily_files)
    store.archive.append(load(spark, data_dir, "tick_archive"))
    return store
