"""Technical indicators on minute closes."""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from snaptide.functions.clock import minute_start
from snaptide.operators.market.series import (
    SYMBOL_DAY_KEYS,
    minute_closes,
    symbol_day_window,
)
from snaptide.settings import Market


def moving_averages(
    ticks: DataFrame,
    spans: Sequence[int] = (5, 20),
    lookback: int = 20,
    market: Market = Market(),
) -> DataFrame:
    """Compute simple moving averages over ``spans`` minutes and flag breakouts from the prior ``lookback`` minutes.

    Windows are time-based: missing minutes are not filled, and no window crosses a date boundary.
    """
    day_window = symbol_day_window("minute")
    close = col("close")
    lookback_window = day_window.rangeBetween(-lookback, -1)
    return (
        minute_closes(ticks, market)
        .select(
            "symbol",
            "minute_start",
            close,
            *(
                avg(close)
                .over(day_window.rangeBetween(1 - span, 0))
                .alias(f"mean_{span}")
                for span in spans
            ),
            F.max(close).over(lookback_window).alias("prior_high"),
            F.min(close).over(lookback_window).alias("prior_low"),
        )
        .withColumn(
            "breakout",
            when(close > col("prior_high"), "up").when(
                close < col("prior_low"), "down"
            ),
        )
    )


def exponential_averages(
    ticks: DataFrame,
    spans: Sequence[int] = (12, 26),
    rsi_period: int = 14,
    market: Market = Market(),
) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index (RSI) over each symbol's history.

    Closes are treated as one continuous series across gaps and dates. RSI is null until the first price change.
    """
    ema_specs = {
        f"ema_{span}": _SmoothingSpec(2 / (span + 1), lambda close, change: close)
        for span in spans
    }
    rsi_specs = {
        "rises": _SmoothingSpec(
            1 / rsi_period, lambda close, change: greatest(change, lit(0.0))
        ),
        "moves": _SmoothingSpec(1 / rsi_period, lambda close, change: F.abs(change)),
    }
    specs = ema_specs | rsi_specs
    if min(spec.memory for spec in specs.values()) < 1.1 * market.session_minutes:
        raise ValueError(
            "A span is too short to be summed in double precision over a session of this length."
        )
    # A flat price decays both sums at the same rate until they underflow, so forward-fill their last valid ratio.
    carried_ratio = when(
        col("is_frozen"), try_divide("last_active.rises", "last_active.moves")
    )
    rsi = when(
        ~col("is_first"), 100 * carried_ratio.otherwise(try_divide("rises", "moves"))
    )
    # Both sides of the join in _with_smoothed_series must read the same rows and columns to reuse the shuffle.
    has_key = col("symbol").isNotNull() & col("trade_date").isNotNull()
    return _with_smoothed_series(
        minute_closes(ticks, market).filter(has_key).drop("minute_start"), specs
    ).select(
        "symbol",
        minute_start(col("minute")).alias("minute_start"),
        "close",
        *ema_specs,
        rsi.alias(f"rsi_{rsi_period}"),
    )


@dataclass(frozen=True)
class _SmoothingSpec:
    """Exponential smoothing of ``signal(close, change)`` with smoothing factor ``weight``."""

    weight: float
    signal: Callable[[Column, Column], Column]

    @property
    def memory(self) -> int:
        """The number of steps after which the decay factor underflows a double."""
        return (
            math.ceil(math.log(sys.float_info.min, 1 - self.weight))
            if self.weight < 1
            else 0
        )

    def faded(self, value: Column, steps: Column) -> Column:
        """Apply ``steps`` steps of exponential decay to ``value``."""
        return value * F.pow(lit(1 - self.weight), steps)


def _with_smoothed_series(
    closes: DataFrame, specs: Mapping[str, _SmoothingSpec]
) -> DataFrame:
    """Add one exponentially smoothed column per spec, without processing a symbol's full history in one task.

    Smoothing is linear, so each value is the sum of two terms: an intraday running sum over the closes after
    the day's first, and the decayed state at that first close. These initial states are computed from one
    summary row per day. ``is_frozen`` is true if the close has not changed since the previous day.
    """
    day_window = symbol_day_window("minute")
    step = col("step")
    close = col("close")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)

    def intraday_component(spec: _SmoothingSpec) -> Column:
        term = when(
            step > 0, spec.weight * spec.signal(close, col("change"))
        ).otherwise(0.0)
        scaled_sum = F.sum(spec.faded(term, -step)).over(running_window)
        return spec.faded(scaled_sum, step)

    intraday = closes.withColumns(
        {
            "step": row_number().over(day_window) - 1,
            "change": close - lag(close).over(day_window),
        }
    ).withColumn(
        "own",
        struct(*(intraday_component(spec).alias(name) for name, spec in specs.items())),
    )
    intraday = intraday.withColumn(
        "changes", count_if(col("change") != 0).over(running_window)
    )
    smoothed = {
        name: col("own")[name] + spec.faded(col("opening")[name], step)
        for name, spec in specs.items()
    }
    return intraday.join(
        _daily_initial_states(intraday, specs), SYMBOL_DAY_KEYS
    ).withColumns(
        smoothed
        | {
            "is_first": col("start") + step == 0,
            "is_frozen": (col("changes") == 0) & ~col("gapped"),
        }
    )


def _daily_initial_states(
    intraday: DataFrame, specs: Mapping[str, _SmoothingSpec]
) -> DataFrame:
    """Compute the initial smoothing state for each symbol and day.

    ``start`` is the number of earlier closes, and ``opening`` holds each smoothed value at the day's first close.
    ``gapped`` is true if that close is a price change. ``last_active`` holds each smoothed value at the end of
    the latest earlier day with a price change.
    """
    start = col("start")
    opening_close = col("first")
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    daily_summaries = (
        intraday.groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            count("*").alias("closes"),
            F.max("changes").alias("changes"),
            min_by("close", "step").alias("first"),
            F.max(when(col("step") == 1, col("close"))).alias("second"),
            max_by("close", "step").alias("last"),
            *(max_by(col("own")[name], "step").alias(name) for name in specs),
        )
        .withColumn("start", F.sum("closes").over(date_window) - col("closes"))
    )

    # A symbol's first close has no previous value, so backfill the next change to seed the series.
    change = coalesce(
        opening_close - lag("last").over(date_window),
        coalesce("second", lead(opening_close).over(date_window)) - opening_close,
    )

    def opening_increment(name: str, spec: _SmoothingSpec) -> Column:
        signal = spec.signal(opening_close, change)
        overnight = (
            spec.faded(lag(name).over(date_window), lit(1)) + spec.weight * signal
        )
        return when(start == 0, signal).otherwise(overnight).alias(name)

    def advance_state(state: Column, steps: Column, increment: Column) -> Column:
        """Decay ``state`` by ``steps`` steps and add ``increment``. A null state is treated as zero."""
        decayed = {
            name: coalesce(specs[name].faded(state[name], steps), lit(0.0))
            for name in specs
        }
        return struct(
            *((decayed[name] + increment[name]).alias(name) for name in specs)
        )

    def accumulate_day(acc: Column, day: Column) -> Column:
        prev_day = try_element_at(acc, lit(-1))
        opening = advance_state(
            prev_day.opening, day.start - prev_day.start, day.opening
        )
        return array_append(acc, day.withField("opening", opening))

    summary = struct(
        "trade_date",
        start,
        "closes",
        "changes",
        "gapped",
        struct(*specs).alias("own"),
        "opening",
    )
    increments = struct(*(opening_increment(*item) for item in specs.items()))
    closing_state = advance_state(col("opening"), col("closes") - 1, col("own"))
    last_active = last(
        when(col("gapped") | (col("changes") > 0), closing_state), ignorenulls=True
    )
    return (
        daily_summaries.withColumns(
            {"opening": increments, "gapped": coalesce(change != 0, lit(False))}
        )
        .groupBy("symbol")
        .agg(sort_array(collect_list(summary)).alias("days"))
        .select(
            "symbol", inline(aggregate("days", F.slice("days", 1, 0), accumulate_day))
        )
        .withColumn(
            "last_active",
            last_active.over(date_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*SYMBOL_DAY_KEYS, start, "opening", "gapped", "last_active")
    )
