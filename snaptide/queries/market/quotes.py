"""Queries that turn polled quote pages into ticks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from snaptide.functions.clock import (
    in_session,
    to_local_date,
    local_time,
    is_within_schedule,
)
from snaptide.functions.parsing import file_date
from snaptide.functions.quotes import is_stale
from snaptide.operators.market import polls
from snaptide.operators.market.calendar import exclude_holidays
from snaptide.operators.market.layouts import (
    LAYOUT_COLUMNS,
    summarize_new_layouts,
    recover_quotes,
)
from snaptide.plans import live_ticks
from snaptide.queries.market._inputs import (
    create_empty_store,
    read_validated_polls,
    read_pages_and_holidays,
)
from snaptide.settings import Market
from snaptide.sinks.database import Database
from snaptide.sources.datasets import load
from snaptide.streaming.quotes import (
    read_current_outages,
    start_outage_watch,
    start_tick_fanout,
    start_tick_ingest,
)
from snaptide.streaming.replay import replay
from snaptide.workspace import materialize, materialized

_POLL_COLUMNS = ("poll_id", "symbol", "fetched_at")


def quote_html_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and quote time from each page, as raw text and as parsed values."""
    quotes = polls.extract_quotes(load(spark, data_dir, "quote_pages"))
    return quotes.select("poll_id", "price_text", "time_text", "value", "datetime")


def price_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw price text and its parsed numeric value."""
    return quote_html_extract(spark, data_dir).select("poll_id", "price_text", "value")


def quote_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw quote time text and its parsed wall-clock timestamp."""
    return quote_html_extract(spark, data_dir).select(
        "poll_id", "time_text", "datetime"
    )


def quote_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quotes from pages missing the expected HTML elements, and report when each layout was first seen."""
    return _recover_quotes_with_layout_stats(load(spark, data_dir, "quote_pages"))


def redesign_quote_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quotes during a permanent site redesign with nested divs, spans, tables and daily CSS class changes."""
    return _recover_quotes_with_layout_stats(load(spark, data_dir, "redesign_pages"))


def quote_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unrecognized page layouts, including when and how widely each was served."""
    return summarize_new_layouts(recover_quotes(load(spark, data_dir, "quote_pages")))


def weekday_hours_filter(
    spark: SparkSession, data_dir: str, market: Market = Market()
) -> DataFrame:
    """Return polls made on weekdays during polling hours."""
    is_scheduled = is_within_schedule(
        local_time(col("fetched_at"), market.zone), market.poll_hours
    )
    return (
        load(spark, data_dir, "quote_pages").filter(is_scheduled).select(*_POLL_COLUMNS)
    )


def holiday_anti_join(
    spark: SparkSession, data_dir: str, market: Market = Market()
) -> DataFrame:
    """Filter out polls made on market holidays."""
    pages, holidays = read_pages_and_holidays(spark, data_dir)
    return exclude_holidays(
        pages, to_local_date(col("fetched_at"), market.zone), holidays
    ).select(*_POLL_COLUMNS)


def trading_hours_filter(
    spark: SparkSession, data_dir: str, market: Market = Market()
) -> DataFrame:
    """Return polls made between market open and close."""
    is_open = in_session(local_time(col("fetched_at"), market.zone), market)
    return load(spark, data_dir, "quote_pages").filter(is_open).select(*_POLL_COLUMNS)


def stale_tick_filter(
    spark: SparkSession, data_dir: str, market: Market = Market()
) -> DataFrame:
    """Filter out stale quotes dated earlier than their poll date."""
    quotes = polls.extract_quotes(
        load(spark, data_dir, "quote_pages"), zone=market.zone
    )
    fresh_quotes = quotes.filter(
        ~is_stale(col("datetime"), to_local_date(col("fetched_at"), market.zone))
    )
    return fresh_quotes.select(*_POLL_COLUMNS, "datetime", "value")


def poll_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validation outcome: accepted, or the first rejection reason."""
    return read_validated_polls(spark, data_dir).select(
        "poll_id", "symbol", "poll_date", "outcome"
    )


def present_tick_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted ticks that are eligible for loading, excluding zero prices."""
    return polls.loadable_ticks(read_validated_polls(spark, data_dir))


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures, success rate and quote delay per symbol and day."""
    return polls.daily_poll_health(read_validated_polls(spark, data_dir))


def tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all polls, write their ticks to the tick table and daily CSVs, and return the tick table."""
    store = create_empty_store(spark)
    live_ticks.ingest_ticks(*read_pages_and_holidays(spark, data_dir), store)
    return store.ticks.read().drop("file_name")


def csv_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted ticks, including zero prices, to the daily CSVs and read them back."""
    store = create_empty_store(spark)
    with materialized(read_validated_polls(spark, data_dir)) as validated_polls:
        live_ticks.append_to_daily_files(
            validated_polls, store, all_new=live_ticks.log_polls(validated_polls, store)
        )
    return store.daily_files.read()


def tick_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live ticks to the tick table and read it back, using the session's database if one is configured."""
    store = create_empty_store(spark, Database.of_session(spark))
    with materialized(read_validated_polls(spark, data_dir)) as validated_polls:
        live_ticks.append_to_tick_table(validated_polls, store)
    return store.ticks.read().select("symbol", "datetime", "value")


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live ticks to the warehouse table and read it back."""
    store = create_empty_store(spark)
    with materialized(read_validated_polls(spark, data_dir)) as validated_polls:
        live_ticks.append_to_warehouse(validated_polls, store)
    return store.warehouse.read()


def warehouse_tick_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return each scheduled poll with its loaded tick or failure reason."""
    store = create_empty_store(spark)
    live_ticks.load_warehouse(*read_pages_and_holidays(spark, data_dir), store)
    load_results = store.warehouse.read().unionByName(
        store.failed_loads.read(), allowMissingColumns=True
    )
    is_loaded = col("failure").isNull().alias("loaded")
    return load_results.select(
        "poll_id", "symbol", is_loaded, "datetime", "index_value", "failure"
    )


def tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pages as a stream, restarting after each input batch, and return the tick table."""
    store = create_empty_store(spark)
    pages, holidays = read_pages_and_holidays(spark, data_dir)
    replay(
        {"quote_pages": pages},
        partial(start_tick_ingest, holidays=holidays, store=store),
    )
    return store.ticks.read().drop("file_name")


def tick_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks to the daily CSVs, warehouse and archive, then count the copies of each tick per sink."""
    store = create_empty_store(spark)
    pages, holidays = read_pages_and_holidays(spark, data_dir)
    replay(
        {"quote_pages": pages},
        partial(start_tick_fanout, holidays=holidays, store=store),
    )

    trade_date = file_date(col("file_name"))
    sinks = {
        "csv": store.daily_files.read().withColumn("trade_date", trade_date),
        "warehouse": store.warehouse.read().withColumnRenamed("index_value", "value"),
        "archive": store.archive.read().withColumn("trade_date", trade_date),
    }
    tick_cols = ("symbol", "trade_date", "datetime", "value")
    ticks = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("sink"), *tick_cols) for name, df in sinks.items()),
    )
    return ticks.groupBy("sink", *tick_cols).agg(count("*").alias("copies"))


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls as a stream and sessionize the failed ones into outages."""
    store = create_empty_store(spark)
    replay(
        {"quote_pages": load(spark, data_dir, "quote_pages")},
        partial(start_outage_watch, store=store),
    )
    return read_current_outages(store)


def _recover_quotes_with_layout_stats(pages: DataFrame) -> DataFrame:
    recovered = materialize(recover_quotes(pages))
    layouts = summarize_new_layouts(recovered).withColumnsRenamed(
        {"first_seen": "layout_since", "pages": "layout_pages"}
    )
    return recovered.join(layouts, LAYOUT_COLUMNS, "left").select(
        *recovered.columns, "layout_since", "layout_pages"
    )
