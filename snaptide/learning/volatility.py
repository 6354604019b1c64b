"""Forecast daily volatility from previous trading days."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    ln,
    row_number,
    var_pop,
)

from snaptide.learning.linear import fit_linear_regression
from snaptide.operators.market.risk import daily_volatility
from snaptide.operators.market.series import SYMBOL_DAY_KEYS
from snaptide.settings import Market
from snaptide.workspace import materialize

_TRADING_DAYS_PER_WEEK = 5


def forecast_volatility(
    ticks: DataFrame,
    cutoff: date,
    min_returns: int = 20,
    min_history: int = 3,
    market: Market = Market(),
) -> DataFrame:
    """Return the actual, predicted and previous volatility for each symbol and day on or after ``cutoff``.

    Log volatility is regressed on its lagged value and its weekly and long-run means, following Corsi,
    "A Simple Approximate Long-Memory Model of Realized Volatility" (2009). The average deviation of all symbols
    from their long-run means on the lagged day separates market-wide shocks from idiosyncratic ones. The model
    is trained on days before the cutoff, and each forecast uses only earlier days. If there is no training data,
    ``trained`` is false and the forecast falls back to the long-run mean.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    log_vol = ln("actual_vol")
    lag_features = {
        "long_run": avg(log_vol).over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last_week": avg(log_vol).over(
            symbol_window.rowsBetween(-_TRADING_DAYS_PER_WEEK, -1)
        ),
        "last_day": lag(log_vol).over(symbol_window),
    }
    history_columns = {
        "last_date": lag("trade_date").over(symbol_window),
        "earlier_days": row_number().over(symbol_window) - 1,
    }
    history = materialize(
        daily_volatility(ticks, market)
        .withColumnRenamed("full_day_vol", "actual_vol")
        .filter((col("return_count") >= min_returns) & (col("actual_vol") > 0))
        .withColumns(lag_features | history_columns)
    )
    market_shock = coalesce(avg(log_vol - col("long_run")), lit(0.0))
    shocks_df = history.groupBy(col("trade_date").alias("last_date")).agg(
        market_shock.alias("market_shock")
    )
    features_df = history.filter(col("earlier_days") >= min_history).join(
        shocks_df, "last_date"
    )

    features = [col(name) for name in (*lag_features, "market_shock")]
    model_prediction = fit_linear_regression(
        features_df.filter(col("trade_date") < cutoff), features, log_vol
    )
    return features_df.filter(col("trade_date") >= cutoff).select(
        *SYMBOL_DAY_KEYS,
        "actual_vol",
        exp("long_run" if model_prediction is None else model_prediction).alias(
            "predicted_vol"
        ),
        exp("last_day").alias("previous_vol"),
        lit(model_prediction is not None).alias("trained"),
    )


def volatility_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the variance of log volatility and the mean squared errors of the model and a previous-day baseline."""
    log_actual = ln("actual_vol")
    return forecasts.agg(
        count("*").alias("days"),
        avg((ln("predicted_vol") - log_actual) ** 2).alias("model_error"),
        avg((ln("previous_vol") - log_actual) ** 2).alias("previous_day_error"),
        var_pop(log_actual).alias("variance"),
        bool_and("trained").alias("trained"),
    )
