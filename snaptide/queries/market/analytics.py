"""Price series, risk metrics and ML queries over the tick table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaptide.learning.sessions import summarize_clusters, cluster_sessions
from snaptide.learning.volatility import forecast_volatility, volatility_errors
from snaptide.operators.market import indicators, risk, series
from snaptide.operators.market.peers import top_correlated_peers
from snaptide.queries.market._inputs import create_empty_store
from snaptide.sources.datasets import load
from snaptide.streaming.replay import replay
from snaptide.streaming.ticks import start_minute_bars


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every minute of the session, forward-filling gaps."""
    return series.forward_fill_minutes(load(spark, data_dir, "ticks"))


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 5-, 15- and 60-minute OHLC bars."""
    return series.build_ohlc_bars(load(spark, data_dir, "ticks"))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars from a tick stream, updating and correcting them as ticks arrive."""
    store = create_empty_store(spark)
    replay(
        {"ticks": load(spark, data_dir, "ticks")},
        partial(start_minute_bars, store=store),
    )
    bars = store.minute_bars.read()
    return bars.select(
        "symbol",
        "minute_start",
        *series.ohlc_columns(),
        col("ticks").alias("row_count")
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily prices, time-weighted average price, overnight gap and return."""
    return series.daily_summaries(load(spark, data_dir, "ticks"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long moving averages per minute and flag breakouts from the recent range."""
    return indicators.moving_averages(load(spark, data_dir, "ticks"))


def tick_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages and the relative strength index per minute."""
    return indicators.exponential_averages(load(spark, data_dir, "ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute returns."""
    return risk.daily_volatility(load(spark, data_dir, "ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's maximum drawdown and its recovery."""
    return risk.max_drawdowns(load(spark, data_dir, "ticks"))


def index_beta(
    spark: SparkSession, data_dir: str, index_symbol: str = "IXMAIN"
) -> DataFrame:
    """Compute each symbol's beta against the benchmark index from one-minute returns."""
    return risk.compute_betas(load(spark, data_dir, "ticks"), index_symbol)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers by correlation of daily returns."""
    return top_correlated_peers(load(spark, data_dir, "ticks"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles of one-minute returns, per symbol and overall."""
    return risk.return_quantiles(load(spark, data_dir, "ticks"))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading sessions by intraday price path and write each cluster's mean path to a report."""
    sessions = cluster_sessions(load(spark, data_dir, "ticks"))
    create_empty_store(spark).reports.add_figures(
        "session_clusters", summarize_clusters(sessions)
    )
    return sessions


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 3)
) -> DataFrame:
    """Compare daily volatility from ``cutoff`` onward with forecasts from earlier days, and report error metrics."""
    forecasts = forecast_volatility(load(spark, data_dir, "ticks"), cutoff)
    create_empty_store(spark).reports.add_figures(
        "volatility_errors", volatility_errors(forecasts)
    )
    return forecasts.drop("previous_vol", "trained")
