"""Queries that discover, parse and store downloaded option chains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from snaptide.operators.options.expiries import download_coverage, expected_expiries
from snaptide.operators.options.positions import OPTION_KEYS
from snaptide.plans.option_chains import archive_chains, load_quotes
from snaptide.plans.stores import OptionStore
from snaptide.sources.chains import explode_chain_cells, filter_chain_files
from snaptide.sources.datasets import load
from snaptide.streaming.chains import start_latest_quotes
from snaptide.streaming.replay import replay
from snaptide.workspace import new_scratch_path


def next_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three weekly expiries for each symbol and date with ticks."""
    return expected_expiries(
        load(spark, data_dir, "ticks").withColumn(
            "as_of_date", col("datetime").cast("date")
        )
    )


def expiry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a chain file was received for each expected expiry on each download date."""
    return download_coverage(load(spark, data_dir, "option_files"))


def option_chain_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode chain files into one row per raw text cell, with the column name from that file's header."""
    cells = explode_chain_cells(
        filter_chain_files(load(spark, data_dir, "option_files"))
    )
    return cells.select(
        "file_path", "line_no", "column_no", "symbol", "expiry", "column_name", "cell"
    )


def option_chain_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines of scheduled downloads to an archive partitioned by expiry and read them back."""
    store = _create_empty_store(spark)
    archive_chains(load(spark, data_dir, "option_files"), store)
    return store.archive.read()


def expiry_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines in each expiry partition of the chain archive."""
    count_exprs = (
        count_distinct("file_path").alias("files"),
        count("*").alias("lines"),
    )
    return option_chain_archive(spark, data_dir).groupBy("expiry").agg(*count_exprs)


def option_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all chains into a single table of typed call and put quotes and read it back."""
    store = _create_empty_store(spark)
    load_quotes(load(spark, data_dir, "option_files"), store)
    return store.quotes.read()


def stream_latest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay chains as a stream and return the latest quote for each option, regardless of arrival order."""
    store = _create_empty_store(spark)
    replay(
        {"option_files": load(spark, data_dir, "option_files")},
        partial(start_latest_quotes, store=store),
    )
    quotes = store.latest_quotes.read()
    return quotes.select(
        *OPTION_KEYS,
        "last_price",
        "open_interest",
        "volume",
        "modified_at",
        "file_path"
    )


def _create_empty_store(spark: SparkSession) -> OptionStore:
    return OptionStore(spark, new_scratch_path(spark, "options"))
