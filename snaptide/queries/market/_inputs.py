"""Shared input and store helpers for market queries."""

from pyspark.sql import DataFrame, SparkSession

from snaptide.operators.market.polls import validate_polls
from snaptide.plans.stores import MarketStore
from snaptide.sinks.database import Database
from snaptide.sources.datasets import load
from snaptide.workspace import new_scratch_path


def read_pages_and_holidays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the polled quote pages and the holiday calendar used to validate them."""
    return load(spark, data_dir, "quote_pages"), load(
        spark, data_dir, "market_holidays"
    )


def read_validated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every poll with its validation outcome."""
    return validate_polls(*read_pages_and_holidays(spark, data_dir))


def create_empty_store(
    spark: SparkSession,
    database: Database | None = None,
    daily_files: str | None = None,
) -> MarketStore:
    """Create a market store at a new scratch path."""
    return MarketStore(
        spark,
        new_scratch_path(spark, "market"),
        database=database,
        daily_files=daily_files,
    )
