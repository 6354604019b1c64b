"""Streaming jobs that ingest quote pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snaptide.operators.market.outages import (
    bucket_failed_polls,
    merge_outages_across_days,
)
from snaptide.operators.market.polls import validate_polls
from snaptide.plans import live_ticks
from snaptide.plans.stores import MarketStore
from snaptide.settings import Market, PageLayout
from snaptide.streaming.runner import Progress, start
from snaptide.workspace import materialized


def start_tick_ingest(
    pages: DataFrame,
    holidays: DataFrame,
    store: MarketStore,
    progress: Progress,
    market: Market = Market(),
    layout: PageLayout = PageLayout(),
) -> StreamingQuery:
    """Log every poll with its outcome, and append the non-zero ticks to the tick table."""

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with materialized(batch_df.distinct()) as polls:
            live_ticks.log_polls(polls, store)
            live_ticks.append_to_tick_table(polls, store)

    return start(
        validate_polls(pages, holidays, market, layout), process_batch, progress
    )


def start_tick_fanout(
    pages: DataFrame,
    holidays: DataFrame,
    store: MarketStore,
    progress: Progress,
    market: Market = Market(),
    layout: PageLayout = PageLayout(),
) -> StreamingQuery:
    """Write each tick to the daily CSV, the warehouse and the archive, in that order."""

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with materialized(batch_df.distinct()) as polls:
            all_new = live_ticks.log_polls(polls, store)
            live_ticks.append_to_daily_files(polls, store, all_new)
            live_ticks.append_to_warehouse(polls, store)
            live_ticks.archive_daily_files(polls, store, all_new)

    return start(
        validate_polls(pages, holidays, market, layout), process_batch, progress
    )


def start_outage_watch(
    pages: DataFrame, store: MarketStore, progress: Progress, quiet_seconds: int = 180
) -> StreamingQuery:
    """Sessionize each symbol's failed polls into outages, which end after ``quiet_seconds`` without a failure.

    A late-arriving poll can extend an outage or merge two outages.
    """

    def process_batch(polls: DataFrame, batch_key: str) -> None:
        store.outages.add(bucket_failed_polls(polls, quiet_seconds), batch_key)

    return start(
        pages.select("symbol", "fetched_at", "status_code"), process_batch, progress
    )


def read_current_outages(store: MarketStore) -> DataFrame:
    """Return the outages across all polls ingested so far, including ongoing ones."""
    return merge_outages_across_days(store.outages.read())
