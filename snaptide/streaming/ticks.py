"""Streaming jobs that ingest ticks. Each micro-batch touches only the date partitions of its own ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snaptide.functions.clock import to_epoch_minute, minute_start
from snaptide.operators.market.series import (
    filter_session_ticks,
    tick_sort_key,
    with_trade_date,
)
from snaptide.plans.stores import MarketStore
from snaptide.settings import Market
from snaptide.streaming.runner import Progress, start


def start_minute_bars(
    ticks: DataFrame, store: MarketStore, progress: Progress, market: Market = Market()
) -> StreamingQuery:
    """Maintain one-minute OHLC bars. Each bar stores its open and close timestamps so late ticks can correct it."""
    single_tick_bars = with_trade_date(filter_session_ticks(ticks, market)).select(
        "symbol",
        "trade_date",
        minute_start(to_epoch_minute(col("datetime"))).alias("minute_start"),
        tick_sort_key().alias("first"),
        col("value").alias("high"),
        col("value").alias("low"),
        tick_sort_key().alias("last"),
        lit(1).alias("ticks"),
    )
    return start(single_tick_bars, store.minute_bars.add, progress)


def start_distinct_ticks(
    ticks: DataFrame, store: MarketStore, progress: Progress
) -> StreamingQuery:
    """Append ticks deduplicated by symbol, timestamp and value, no matter how late a duplicate arrives.

    Stored files outside the batch's minute range are skipped. Spark cannot use TIMESTAMP_NTZ columns for data
    skipping, so ticks are stored with a ``minute_no``. Rows with a null ``minute_no`` are always compared.
    """
    keys = ["datetime", "symbol", "value"]
    minute_no = col("minute_no")

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        min_minute, max_minute = batch_df.agg(
            F.min(minute_no), F.max(minute_no)
        ).first()
        pruning_filter = (
            minute_no.between(lit(min_minute), lit(max_minute)) | minute_no.isNull()
        )
        store.distinct_ticks.append_new(
            with_trade_date(batch_df.distinct()), keys, pruning_filter
        )

    return start(
        ticks.select(*keys, to_epoch_minute(col("datetime")).alias("minute_no")),
        process_batch,
        progress,
    )
