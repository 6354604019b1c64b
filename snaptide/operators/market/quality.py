"""Data quality and completeness checks for the tick table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
)

from snaptide.functions.clock import (
    MICROS_PER_DAY,
    MINUTES_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
    in_session,
    is_weekday,
    to_epoch_minute,
    to_micros,
)
from snaptide.functions.parsing import is_positive
from snaptide.operators.common.timeline import with_bounded_window_columns
from snaptide.operators.market.calendar import explode_trading_days, with_holiday_flag
from snaptide.operators.market.series import (
    SYMBOL_DAY_KEYS,
    filter_session_ticks,
    with_trade_date,
    symbol_day_window,
)
from snaptide.session import bounded_tasks
from snaptide.settings import Market
from snaptide.workspace import materialize

_MOMENT = ["datetime", "symbol"]


def validate_ticks(
    ticks: DataFrame, holidays: DataFrame, market: Market = Market()
) -> DataFrame:
    """Deduplicate ticks, adding the row count as ``copies`` and the first failed check, or ``kept``, as ``verdict``.

    If a symbol has several valid prices at one timestamp, the highest is kept and the rest are marked ``conflict``.
    """
    value = col("value")
    conflicts = (
        ticks.filter(is_positive(value))
        .groupBy(*_MOMENT)
        .agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
        .filter(col("least") < col("greatest"))
    )
    verdict = (
        when(~is_positive(value), "bad_value")
        .when(~is_weekday(col("trade_date")), "weekend")
        .when(col("is_holiday"), "holiday")
        .when(~in_session(col("datetime"), market), "outside_hours")
        .when(value < col("greatest"), "conflict")
        .otherwise("kept")
    )
    return (
        _count_duplicates(ticks)
        .join(conflicts, _MOMENT, "left")
        .transform(with_trade_date)
        .transform(with_holiday_flag, col("trade_date"), holidays)
        .select(
            "symbol",
            "datetime",
            "value",
            "copies",
            verdict.alias("verdict"),
            "trade_date",
        )
    )


def coverage(
    ticks: DataFrame,
    holidays: DataFrame,
    first: date,
    last: date,
    market: Market = Market(),
) -> DataFrame:
    """Compute minute-level tick coverage and gaps for each symbol and trading day from ``first`` to ``last``."""
    session_length = market.session_minutes
    slot = col("slot")
    session_minute = (
        pmod(to_epoch_minute(col("datetime")), lit(MINUTES_PER_DAY))
        - market.first_minute
    )
    covered = with_trade_date(filter_session_ticks(ticks, market)).select(
        *SYMBOL_DAY_KEYS, session_minute.alias("slot")
    )
    # A sentinel row just after each expected session captures the trailing gap and keeps days with no ticks.
    sentinels = explode_trading_days(
        ticks.select("symbol").distinct(), first, last, holidays
    )
    minutes_covered = count_if(slot < session_length)
    return (
        covered.distinct()
        .unionByName(sentinels.withColumn("slot", lit(session_length)))
        .withColumn("gap", slot - lag(slot, 1, -1).over(symbol_day_window("slot")) - 1)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            minutes_covered.cast("int").alias("minutes_covered"),
            (minutes_covered / session_length).alias("coverage"),
            count_if(col("gap") > 0).cast("int").alias("gaps"),
            F.max("gap").cast("int").alias("longest_gap"),
            (F.max(slot) == session_length).alias("is_expected"),
        )
        .filter("is_expected")
        .drop("is_expected")
    )


def audit_calendar(
    ticks: DataFrame, holidays: DataFrame, market: Market = Market()
) -> DataFrame:
    """Check the trading calendar against the number of symbols whose price moved on each date with ticks.

    ``finding`` is ``traded_while_closed`` if most symbols moved on a weekend or holiday, and
    ``still_while_open`` if none moved on a trading day, which suggests a holiday missing from the calendar.
    """
    is_open = col("is_trading_day")
    finding = (
        when(
            ~is_open & (2 * col("moving_symbols") > col("symbols")),
            "traded_while_closed",
        )
        .when(is_open & (col("moving_symbols") == 0), "still_while_open")
        .otherwise("as_listed")
    )
    return (
        with_trade_date(filter_session_ticks(ticks, market))
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg((F.min("value") < F.max("value")).alias("moved"))
        .groupBy("trade_date")
        .agg(F.count("*").alias("symbols"), count_if("moved").alias("moving_symbols"))
        .transform(with_holiday_flag, col("trade_date"), holidays)
        .withColumn(
            "is_trading_day", is_weekday(col("trade_date")) & ~col("is_holiday")
        )
        .select(
            "trade_date",
            "is_trading_day",
            "symbols",
            "moving_symbols",
            finding.alias("finding"),
        )
    )


def frozen_runs(
    ticks: DataFrame, min_rows: int = 5, block_seconds: int = 3600
) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows with the same price, per symbol and date.

    Runs are detected within time blocks of ``block_seconds``; use shorter blocks for high-volume symbols. Only a
    block's first and last run can cross its boundary, so only those are merged across the whole day.
    The result is materialized eagerly, with the number of tasks scaled to the tick count.
    """
    runs = _find_stale_price_runs(ticks, min_rows, block_seconds)
    with bounded_tasks(ticks.sparkSession, ticks.count()):
        return materialize(runs)


def _find_stale_price_runs(
    ticks: DataFrame, min_rows: int, block_seconds: int
) -> DataFrame:
    value = col("value")
    has_min_rows = col("row_count") >= min_rows
    block_window = Window.partitionBy("block", "symbol").orderBy("run_start", "value")
    tick_runs = _count_duplicates(ticks.filter(is_positive(value))).select(
        "symbol",
        _time_block(block_seconds).alias("block"),
        value,
        col("datetime").alias("run_start"),
        col("datetime").alias("run_end"),
        col("copies").alias("row_count"),
        lit(1).alias("distinct_times"),
    )
    lagged = tick_runs.withColumns(
        {
            "before": lag(value).over(block_window),
            "after": lead(value).over(block_window),
        }
    )
    # Most ticks differ from both neighbours, so drop them early to avoid single-row groups. Null at block boundaries.
    is_isolated = (value != col("before")) & (value != col("after"))
    block_runs = _merge_adjacent_runs(
        lagged.filter(has_min_rows | ~is_isolated.eqNullSafe(True)),
        ["block", "symbol"],
        value == col("before"),
        bool_or(col("before").isNull()).alias("opens_block"),
        bool_or(col("after").isNull()).alias("closes_block"),
    )

    at_edge = col("opens_block") | col("closes_block")
    candidates = with_trade_date(block_runs.filter(at_edge | has_min_rows), "run_start")
    keys = [*SYMBOL_DAY_KEYS, "inner_block"]
    day_window = Window.partitionBy(*keys).orderBy("run_start", "value")
    extends_run = col("opens_block") & (value == lag(value).over(day_window))
    runs = _merge_adjacent_runs(
        candidates.withColumn("inner_block", when(~at_edge, col("block"))),
        keys,
        extends_run,
    )
    return runs.filter(has_min_rows).select(
        "symbol", "run_start", "value", "run_end", "row_count", "distinct_times"
    )


def spikes(
    ticks: DataFrame,
    reach: int = 5,
    min_ticks: int = 5,
    tolerance: float = 0.05,
    market: Market = Market(),
    block_seconds: int = 3600,
) -> DataFrame:
    """Find ticks whose relative deviation from the centred rolling median exceeds ``tolerance``.

    The window covers the tick itself and ``reach`` ticks on either side within the same day. Ticks with fewer
    than ``min_ticks`` in their window are skipped. Each task sorts at most ``block_seconds`` of a symbol's ticks.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        return {"prices": collect_list("value").over(window.rowsBetween(-reach, reach))}

    windowed_ticks = with_bounded_window_columns(
        with_trade_date(filter_session_ticks(ticks, market).distinct()),
        keys=SYMBOL_DAY_KEYS,
        order=["datetime", "value"],
        block=_time_block(block_seconds),
        reach=reach,
        columns=collect_window_prices,
    )
    prices = sort_array("prices")
    count = size("prices")
    median = (prices[shiftright(count - 1, 1)] + prices[shiftright(count, 1)]) / 2
    return (
        windowed_ticks.filter(count >= min_ticks)
        .select("symbol", "datetime", "value", median.alias("local_median"))
        .withColumn("deviation", col("value") / col("local_median") - 1)
        .filter(F.abs("deviation") > tolerance)
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], extends_run: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge each run into the previous one where ``extends_run`` is true."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("run_start", "value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("is_new", ~coalesce(extends_run, lit(False)))
        .withColumn("run_no", count_if("is_new").over(window))
        .groupBy(*keys, "run_no", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_times").alias("distinct_times"),
            *extra_aggs,
        )
    )


def _time_block(seconds: int) -> Column:
    if MICROS_PER_DAY % (seconds * MICROS_PER_SECOND):
        raise ValueError(
            "Blocks must not reach across midnight, so their length must divide a day."
        )
    return floor_div(to_micros(col("datetime")), seconds * MICROS_PER_SECOND)


def _count_duplicates(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(*_MOMENT, "value").agg(F.count("*").alias("copies"))
