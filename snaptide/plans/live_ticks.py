"""Ingest polled quotes into the daily files, the tick table, the warehouse and the archive.

Polls are logged before anything else is written. If none of a batch's polls are already in the log, no
file can contain its ticks, so they are appended directly. Otherwise, such as on a retry after an
interruption, the files for the affected dates are reconciled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snaptide.operators.market.polls import (
    accepted_ticks,
    failed_loads,
    validate_polls,
    loadable_ticks,
)
from snaptide.plans.stores import MarketStore
from snaptide.settings import Market, PageLayout
from snaptide.sources.tick_files import daily_file_name
from snaptide.workspace import materialized

_POLL_KEYS = ["poll_id"]


class MissingTickError(RuntimeError):
    """Raised when a scheduled poll produces no tick that can be loaded into the warehouse."""


def ingest_ticks(
    pages: DataFrame,
    holidays: DataFrame,
    store: MarketStore,
    market: Market = Market(),
    layout: PageLayout = PageLayout(),
) -> None:
    """Log every poll with its outcome, and append its tick to the daily CSV and the tick table."""
    with materialized(validate_polls(pages, holidays, market, layout)) as polls:
        all_new = log_polls(polls, store)
        append_to_daily_files(polls, store, all_new)
        append_to_tick_table(polls, store)


def load_warehouse(
    pages: DataFrame,
    holidays: DataFrame,
    store: MarketStore,
    market: Market = Market(),
    layout: PageLayout = PageLayout(),
    strict: bool = False,
) -> None:
    """Append each scheduled poll's tick to the warehouse, and record polls without a tick as failed loads.

    If ``strict`` is set, a failed load raises ``MissingTickError`` before anything is written.
    """
    with materialized(validate_polls(pages, holidays, market, layout)) as polls:
        failures = failed_loads(polls)
        if strict and (first_failure := failures.first()):
            raise MissingTickError(
                f"Poll {first_failure.poll_id} of {first_failure.symbol} has no tick: {first_failure.failure}."
            )
        store.failed_loads.append_new(failures, _POLL_KEYS)
        append_to_warehouse(polls, store)


def log_polls(polls: DataFrame, store: MarketStore) -> bool:
    """Append new polls to the log, including rejected ones with their reason. Return whether all were new."""
    logged_ids = (
        store.polls.read_near(polls)
        .filter(_poll_id_range_filter(polls))
        .select(*_POLL_KEYS)
    )
    all_new = logged_ids.join(polls, _POLL_KEYS, "left_semi").isEmpty()
    store.polls.append(
        polls if all_new else polls.join(logged_ids, _POLL_KEYS, "left_anti")
    )
    return all_new


def append_to_daily_files(polls: DataFrame, store: MarketStore, all_new: bool) -> None:
    """Append the ticks of logged ``polls`` to their CSVs if ``all_new``; otherwise reconcile the CSVs with the log.

    The files have no poll ID, and identical ticks from different polls must all be kept. Only the log
    can distinguish these legitimate duplicates from a retry.
    """
    if all_new:
        store.daily_files.append(_with_file_name(accepted_ticks(polls)))
    else:
        store.daily_files.append_missing(
            _with_file_name(accepted_ticks(store.polls.read_near(polls)))
        )


def append_to_tick_table(polls: DataFrame, store: MarketStore) -> None:
    """Append non-zero ticks to the tick table, skipping polls that are already loaded."""
    store.ticks.append_new(
        _with_file_name(loadable_ticks(polls)), _POLL_KEYS, _poll_id_range_filter(polls)
    )


def append_to_warehouse(polls: DataFrame, store: MarketStore) -> None:
    """Append the non-zero ticks of polls not yet in the warehouse, renaming ``value`` to ``index_value``."""
    store.warehouse.append_new(
        loadable_ticks(polls).withColumnRenamed("value", "index_value"),
        _POLL_KEYS,
        _poll_id_range_filter(polls),
    )


def archive_daily_files(polls: DataFrame, store: MarketStore, all_new: bool) -> None:
    """Append the ticks of ``polls`` to the archive if ``all_new``; otherwise merge in the full daily files."""
    ticks = _with_file_name(accepted_ticks(polls))
    if all_new:
        store.archive.append(ticks)
    else:
        store.archive.append_missing(store.daily_files.read_near(ticks), near=ticks)


def _poll_id_range_filter(polls: DataFrame) -> Column:
    """Build a predicate on the batch's ``poll_id`` range.

    IDs increase in arrival order, so this lets a scan skip the files of earlier batches.
    """
    return col("poll_id").between(
        *polls.agg(F.min("poll_id"), F.max("poll_id")).first()
    )


def _with_file_name(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("file_name", daily_file_name(col("trade_date")))
