"""Resample irregular ticks into regular price series.

Only positive prices within session hours are used, on any date. Ticks are ordered by time and then by
value, and duplicates count once. Ticks are first aggregated to one row per minute or per quote time,
so the size of each daily window partition is bounded regardless of how many collectors poll a symbol.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lag,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from snaptide.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
    in_session,
    to_epoch_minute,
    minute_start,
    to_micros,
)
from snaptide.functions.parsing import is_positive
from snaptide.settings import Market

SYMBOL_DAY_KEYS = ["symbol", "trade_date"]

# An index does not move this much in a minute, so a larger log return is treated as a bad tick.
MAX_MINUTE_RETURN = 0.05


def filter_session_ticks(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the ticks with a finite, positive price between market open and close."""
    is_valid = is_positive(col("value")) & in_session(col("datetime"), market)
    return ticks.filter(is_valid).select("symbol", "datetime", "value")


def tick_sort_key() -> Column:
    """Return a sortable struct whose minimum is a period's opening tick and whose maximum is its closing tick."""
    return struct("datetime", "value")


def combine_minute_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per symbol and minute."""
    return bars.groupBy("minute_start", "symbol", "trade_date").agg(
        *bar_merge_aggregates()
    )


def symbol_day_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by symbol and trade date, ordered by ``order_cols``."""
    return Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy(*order_cols)


def with_trade_date(rows: DataFrame, time: str = "datetime") -> DataFrame:
    """Add ``trade_date``, derived from the timestamp column named by ``time``."""
    return rows.withColumn("trade_date", col(time).cast("date"))


def quote_ranges(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the ``low`` and ``high`` per quote time, which are also its first and last price in tick order."""
    grouped = filter_session_ticks(ticks, market).groupBy("datetime", "symbol")
    return with_trade_date(
        grouped.agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )


def minute_closes(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the ``close`` and ``minute_start`` of each ``minute`` that has a tick."""
    return (
        filter_session_ticks(ticks, market)
        .groupBy(to_epoch_minute(col("datetime")).alias("minute"), "symbol")
        .agg(F.max(tick_sort_key()).value.alias("close"))
        .withColumn("minute_start", minute_start(col("minute")))
        .transform(with_trade_date, "minute_start")
    )


def minute_returns(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Compute the ``log_return`` between consecutive minute closes, excluding gaps and outliers."""
    day_window = symbol_day_window("minute")
    is_consecutive = col("minute") - lag("minute").over(day_window) == 1
    log_return = when(is_consecutive, ln(col("close") / lag("close").over(day_window)))
    return (
        minute_closes(ticks, market)
        .select(*SYMBOL_DAY_KEYS, "minute", log_return.alias("log_return"))
        .filter(F.abs("log_return") <= MAX_MINUTE_RETURN)
    )


def forward_fill_minutes(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Forward-fill the latest price, with its age, onto a one-minute grid for each day that has ticks.

    Prices are not filled across dates, so the minutes before a day's first tick have a null price.
    """
    minute, last_tick = col("minute"), col("last")
    midnight = minute - pmod(minute, lit(MINUTES_PER_DAY))
    day_window = symbol_day_window("minute")
    # Round each tick's time up to a whole minute, then fill forward until the next minute that has a tick.
    effective_minute = floor_div(
        to_micros(col("datetime")) + (MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE
    )
    fill_start = when(
        lag(minute).over(day_window).isNull(), midnight + market.first_minute
    ).otherwise(minute)
    fill_end = coalesce(
        lead(minute).over(day_window) - 1, midnight + market.last_minute
    )
    has_price = col("slot") >= minute
    return (
        filter_session_ticks(ticks, market)
        .groupBy(effective_minute.alias("minute"), "symbol")
        .agg(F.max(tick_sort_key()).alias("last"))
        .transform(with_trade_date, "last.datetime")
        .withColumns(
            {
                "slots": sequence(fill_start, fill_end),
                "quoted_at": to_micros(last_tick.datetime),
            }
        )
        .withColumn("slot", explode_outer("slots"))
        .select(
            "symbol",
            minute_start(col("slot")).alias("grid_time"),
            when(has_price, last_tick.value).alias("value"),
            when(
                has_price,
                floor_div(
                    col("slot") * MICROS_PER_MINUTE - col("quoted_at"),
                    MICROS_PER_SECOND,
                ),
            ).alias("age_seconds"),
        )
        .withColumn("carried", coalesce(col("age_seconds") >= 60, lit(False)))
    )


def build_ohlc_bars(
    ticks: DataFrame, lengths: Sequence[int] = (5, 15, 60), market: Market = Market()
) -> DataFrame:
    """Build OHLC bars for each interval in ``lengths`` (in minutes), aligned to the market open.

    Ticks are aggregated once, at the greatest common divisor of ``lengths``, then rolled up to each interval.
    """

    def floor_to_bar_start(minute: Column, length: Column | int) -> Column:
        minutes_since_open = pmod(minute, lit(MINUTES_PER_DAY)) - market.first_minute
        return (minute - minutes_since_open % length).alias("minute")

    base_bars = (
        filter_session_ticks(ticks, market)
        .distinct()
        .withColumn("minute", to_epoch_minute(col("datetime")))
        .groupBy(floor_to_bar_start(col("minute"), math.gcd(*lengths)), "symbol")
        .agg(
            F.min(tick_sort_key()).alias("first"),
            F.max("value").alias("high"),
            F.min("value").alias("low"),
            F.max(tick_sort_key()).alias("last"),
            count("*").alias("ticks"),
        )
    )
    return (
        base_bars.withColumn("bar_minutes", explode(lit(sorted(set(lengths)))))
        .groupBy(
            floor_to_bar_start(col("minute"), col("bar_minutes")),
            "symbol",
            "bar_minutes",
        )
        .agg(*bar_merge_aggregates())
        .select(
            "symbol",
            "bar_minutes",
            minute_start(col("minute")).alias("bar_start"),
            *ohlc_columns(),
            col("ticks").alias("tick_count"),
        )
    )


def bar_merge_aggregates() -> list[Column]:
    """Return aggregates that merge the ``first``, ``high``, ``low``, ``last`` and ``ticks`` of partial bars."""
    agg_funcs = {
        "first": F.min,
        "high": F.max,
        "low": F.min,
        "last": F.max,
        "ticks": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def ohlc_columns() -> list[Column]:
    """Return the open, high, low and close columns of an aggregated bar."""
    return [
        col("first.value").alias("open"),
        col("high"),
        col("low"),
        col("last.value").alias("close"),
    ]


def daily_summaries(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Compute daily OHLC, the time-weighted average price and returns since the previous close, per symbol."""
    quote_micros = to_micros(col("datetime"))
    seconds_to_next_quote = (
        lead(quote_micros).over(symbol_day_window("datetime")) - quote_micros
    ) / MICROS_PER_SECOND
    close = max_by("high", "datetime")
    twap = try_divide(F.sum(col("high") * col("held")), F.sum("held"))
    previous_close = col("previous_close")
    return (
        quote_ranges(ticks, market)
        .withColumn("held", seconds_to_next_quote)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            min_by("low", "datetime").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            close.alias("close"),
            coalesce(twap, close).alias("time_weighted"),
        )
        .withColumn(
            "previous_close",
            lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")),
        )
        .withColumns(
            {
                "overnight_gap": col("open") / previous_close - 1,
                "day_return": col("close") / previous_close - 1,
            }
        )
    )
