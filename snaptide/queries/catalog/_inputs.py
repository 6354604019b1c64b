"""Shared input readers and store factories for the catalog queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaptide.plans.snapshots import Responses
from snaptide.plans.stores import CatalogStore
from snaptide.sources.datasets import load
from snaptide.sources.snapshots import filter_dated_rows
from snaptide.workspace import new_scratch_path

# The day after the last run in the stored cumulative table.
NEXT_RUN_DATE = date(2025, 1, 6)


def read_responses(spark: SparkSession, data_dir: str) -> Responses:
    """Read the raw API responses."""
    return Responses(
        channels=load(spark, data_dir, "channel_responses"),
        pages=load(spark, data_dir, "playlist_pages"),
        videos=load(spark, data_dir, "video_responses"),
    )


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot rows that have an extraction date."""
    return filter_dated_rows(load(spark, data_dir, "snapshot_rows"))


def create_empty_store(spark: SparkSession) -> CatalogStore:
    """Create an empty catalog store in a new scratch directory."""
    return CatalogStore(spark, new_scratch_path(spark, "catalog"))


def create_store_with_state(spark: SparkSession, data_dir: str) -> CatalogStore:
    """Create a store whose cumulative table is seeded from ``catalog_state``."""
    store = create_empty_store(spark)
    store.cumulative.append(load(spark, data_dir, "catalog_state"))
    return store
