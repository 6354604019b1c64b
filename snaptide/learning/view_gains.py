"""Forecast how many views a title will gain."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    unix_date,
)

from snaptide.learning.linear import fit_linear_regression
from snaptide.operators.catalog.daily import (
    TITLE_KEY,
    TITLE_DAY_KEY,
    get_readings_with_views,
)
from snaptide.operators.catalog.growth import age_days
from snaptide.workspace import materialize

_RECENT_READINGS = 7
# Fallback age for a title whose publish date cannot be parsed.
_DEFAULT_AGE_DAYS = 365
# Natural log of the maximum signed 64-bit counter value.
_MAX_LOG_GAIN = 43.6


def forecast_gains(df: DataFrame, cutoff: date, horizon_days: int = 7) -> DataFrame:
    """Predict the gain over the horizon for each title with a reading on ``cutoff``, with the actual gain if known.

    The model is trained on earlier readings whose horizon ended by the cutoff, and features are
    backward-looking, so no data after the cutoff leaks into a prediction. If there is no training data,
    ``trained`` is false and the prediction extrapolates the recent daily rate.
    """
    extraction_date = col("extraction_date")
    gain = col("actual_gain")
    is_training_row = (extraction_date <= cutoff - timedelta(days=horizon_days)) & (
        gain > 0
    )
    history = materialize(
        _add_features(df, horizon_days).filter(
            is_training_row | (extraction_date == cutoff)
        )
    )

    features = _build_feature_columns(horizon_days)
    model_prediction = fit_linear_regression(
        history.filter(is_training_row), features, log1p(gain)
    )
    log_gain = features[0] if model_prediction is None else model_prediction
    predicted_gain = expm1(least(greatest(log_gain, lit(0.0)), lit(_MAX_LOG_GAIN)))
    return history.filter(extraction_date == cutoff).select(
        *TITLE_KEY,
        col("view_counts").alias("cutoff_views"),
        gain,
        predicted_gain.alias("predicted_gain"),
        lit(model_prediction is not None).alias("trained"),
    )


def evaluate_gain_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ln(1 + gain) on positive gains, for the model and a median baseline."""
    positive_gains = forecasts.filter(col("actual_gain") > 0)
    log_actual = log1p("actual_gain")
    errors = positive_gains.withColumn(
        "constant", positive_gains.agg(percentile_approx(log_actual, 0.5)).scalar()
    ).agg(
        count("*").alias("titles"),
        avg(F.abs(log_actual - log1p("predicted_gain"))).alias("model_error"),
        avg(F.abs(log_actual - col("constant"))).alias("constant_error"),
    )
    return errors.withColumn("trained", forecasts.agg(bool_and("trained")).scalar())


def _add_features(df: DataFrame, horizon_days: int) -> DataFrame:
    """Return each reading with the title's age, its recent daily ``rates``, and the actual gain over the horizon."""
    views = col("view_counts")
    day = unix_date("extraction_date")
    title_window = Window.partitionBy(*TITLE_KEY).orderBy("day")
    rate = (views - lag(views).over(title_window)) / (day - lag(day).over(title_window))
    views_at_horizon = F.max(views).over(
        title_window.rangeBetween(horizon_days, horizon_days)
    )
    return (
        get_readings_with_views(df)
        .withColumn("day", day)
        .withColumn("rate", rate)
        .select(
            *TITLE_DAY_KEY,
            views,
            age_days().alias("age"),
            sort_array(
                collect_list("rate").over(
                    title_window.rowsBetween(1 - _RECENT_READINGS, 0)
                )
            ).alias("rates"),
            (views_at_horizon - views).alias("actual_gain"),
        )
    )


def _build_feature_columns(horizon_days: int) -> list[Column]:
    """Build the features. The first is the log gain at the median recent rate, which is robust to counter errors."""
    views = col("view_counts")
    rates = col("rates")
    age = greatest(coalesce("age", lit(_DEFAULT_AGE_DAYS)), lit(0)) + 1
    lifetime_rate = views / age
    recent_rate = coalesce(get(rates, shiftright(size(rates) - 1, 1)), lifetime_rate)
    return [
        log1p(horizon_days * greatest(recent_rate, lit(0.0))),
        log1p(horizon_days * lifetime_rate),
        log1p(horizon_days / age),
        (recent_rate <= 0).cast("double") * log1p(horizon_days * lifetime_rate),
        (size(rates) == 0).cast("double"),
    ]
