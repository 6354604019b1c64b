"""Risk metrics: volatility, drawdown, beta and return quantiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from snaptide.operators.market.series import (
    SYMBOL_DAY_KEYS,
    minute_returns,
    quote_ranges,
    symbol_day_window,
)
from snaptide.settings import Market

_RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_volatility(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Compute realized volatility from minute returns per symbol and day, both raw and scaled to a full session."""
    log_return = col("log_return")
    count = F.count("*")
    realized_vol = sqrt(F.sum(log_return * log_return))
    return (
        minute_returns(ticks, market)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            count.alias("return_count"),
            realized_vol.alias("realized_vol"),
            (realized_vol * sqrt((market.session_minutes - 1) / count)).alias(
                "full_day_vol"
            ),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdowns(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Compute the maximum drawdown per symbol and day, with its peak, trough and recovery times.

    Ticks that share a timestamp are ordered by ascending price, so a trough is always that timestamp's low,
    and a peak or recovery is its high.
    """
    day_window = symbol_day_window("datetime")
    time = col("datetime")
    trough = col("trough")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_peak = greatest(
        "low", F.max("high").over(day_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    drawdown_sort_key = struct(
        (col("low") / col("peak") - 1).alias("change"), time, "low", "peak"
    )
    at_peak = col("high") >= trough.peak
    return (
        quote_ranges(ticks, market)
        .withColumn("peak", running_peak)
        .withColumn("trough", F.min(drawdown_sort_key).over(full_day_window))
        .filter(at_peak)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            F.abs(F.min(trough.change)).alias("max_drawdown"),
            F.min(time).alias("peak_time"),
            F.min(trough.peak).alias("peak_value"),
            F.min(trough.datetime).alias("trough_time"),
            F.min(trough.low).alias("trough_value"),
            F.min(when((trough.change < 0) & (time >= trough.datetime), time)).alias(
                "recovery_time"
            ),
        )
    )


def compute_betas(
    ticks: DataFrame, index: str, min_pairs: int = 30, market: Market = Market()
) -> DataFrame:
    """Compute the beta and correlation of each symbol's minute returns against the benchmark symbol ``index``."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    returns = minute_returns(ticks, market)
    index_returns = returns.filter(col("symbol") == index).select(
        "minute", col("log_return").alias("index_return")
    )
    covariance = covar_pop("log_return", "index_return")
    beta = try_divide(covariance, var_pop("index_return"))
    correlation = try_divide(
        covariance, stddev_pop("log_return") * stddev_pop("index_return")
    )
    return (
        returns.filter(col("symbol") != index)
        .join(index_returns, "minute")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pairs"),
            when(has_variance("index_return"), beta).alias("beta"),
            when(
                has_variance("index_return") & has_variance("log_return"), correlation
            ).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def return_quantiles(ticks: DataFrame, market: Market = Market()) -> DataFrame:
    """Compute approximate quantiles of minute returns per symbol, plus an overall rollup row with a null symbol."""
    quantiles = percentile_approx(
        "log_return", list(_RETURN_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        minute_returns(ticks, market)
        .rollup("symbol")
        .agg(
            F.count("*").alias("return_count"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(_RETURN_QUANTILES)
            ),
        )
    )
