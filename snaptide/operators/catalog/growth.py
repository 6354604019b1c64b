"""Day-over-day growth metrics for the view and like counts in daily snapshots."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    lag,
    last,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sort_array,
    struct,
    unix_date,
    when,
)

from snaptide.functions.parsing import extract_iso_date
from snaptide.operators.catalog.daily import (
    CHANNEL_DAY_KEY,
    TITLE_KEY,
    TITLE_DAY_KEY,
    title_window,
    get_readings_with_views,
    get_daily_readings,
)
from snaptide.operators.common.groups import top_n_per_group
from snaptide.operators.common.ranks import exact_quantiles


def age_days() -> Column:
    """Return the days from publish date to extraction date, or null if the publish date cannot be parsed."""
    return datediff("extraction_date", extract_iso_date(col("publish_date")))


def compute_view_gains(snapshots: DataFrame) -> DataFrame:
    """Compute the view and like deltas between each title's consecutive readings that have views."""
    return get_readings_with_views(snapshots, "like_counts").select(
        *TITLE_DAY_KEY,
        "view_counts",
        _days_since_previous().alias("days_between"),
        _delta_from_previous("view_counts").alias("view_gain"),
        _delta_from_previous("like_counts").alias("like_gain"),
        (_delta_from_previous("view_counts") / _days_since_previous()).alias(
            "views_per_day"
        ),
    )


def rank_trending_titles(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top titles per day and category, ranked by views gained since the previous calendar day."""
    growing_titles = (
        get_readings_with_views(snapshots, "category")
        .withColumn(
            "view_gain",
            when(_days_since_previous() == 1, _delta_from_previous("view_counts")),
        )
        .filter(col("view_gain") > 0)
    )
    group_keys = ["extraction_date", "category"]
    ranked = top_n_per_group(
        growing_titles, group_keys, [desc("view_gain"), *TITLE_KEY], top_n
    )
    return ranked.select(*group_keys, "place", *TITLE_KEY, "view_gain", "view_counts")


def decompose_channel_changes(snapshots: DataFrame) -> DataFrame:
    """Break down each channel's daily change in total views by new, continuing and removed titles."""
    day = col("extraction_date")
    views = coalesce("view_counts", lit(0))
    # Pre-aggregate titles by their previous reading date, which leaves only a few rows per channel and day.
    cohorts = (
        get_daily_readings(snapshots, "view_counts")
        .withColumns(
            {
                "last_read": lag(day).over(title_window()),
                "views_then": lag(views).over(title_window()),
            }
        )
        .groupBy(*CHANNEL_DAY_KEY, "last_read")
        .agg(
            count("*").alias("titles"),
            F.sum(views).alias("views"),
            F.sum("views_then").alias("views_then"),
        )
    )
    channel_window = Window.partitionBy("channel_id").orderBy(unix_date(day))
    previous_day = F.max(day).over(
        channel_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_continuing(name: str) -> Column:
        return F.sum(when(col("continues"), col(name)).otherwise(0))

    daily_totals = (
        cohorts.withColumn("continues", col("last_read") == previous_day)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            F.sum("titles").alias("titles"),
            F.sum("views").alias("total_views"),
            (F.sum("views") - sum_continuing("views")).alias("new_views"),
            (sum_continuing("views") - sum_continuing("views_then")).alias(
                "continuing_gain"
            ),
            sum_continuing("views_then").alias("kept_views"),
        )
    )
    return daily_totals.withColumns(
        {
            "lost_views": lag("total_views", 1, 0).over(channel_window)
            - col("kept_views"),
            "gain_7d": F.sum("continuing_gain").over(
                channel_window.rangeBetween(-6, 0)
            ),
        }
    ).drop("kept_views")


def detect_view_anomalies(
    snapshots: DataFrame, spike_factor: float = 10.0
) -> DataFrame:
    """Return anomalous readings, labeled ``missing``, ``fell`` or ``leap`` relative to the last valid reading.

    A ``leap`` is a daily view rate above ``spike_factor`` times the median of the title's previous three rates.
    """
    views = col("view_counts")
    previous = col("previous")
    is_valid = coalesce(views > 0, lit(False))
    preceding_window = title_window().rowsBetween(Window.unboundedPreceding, -1)
    last_valid = last(
        when(is_valid, struct("extraction_date", views)), ignorenulls=True
    ).over(preceding_window)
    rate = when(
        is_valid,
        (views - previous.view_counts)
        / datediff("extraction_date", previous.extraction_date),
    )

    validity_window = Window.partitionBy(*TITLE_KEY, is_valid).orderBy(
        "extraction_date"
    )
    recent_rates = [lag("rate", offset).over(validity_window) for offset in (1, 2, 3)]
    median_rate = when(
        recent_rates[-1].isNotNull(), sort_array(array(*recent_rates))[1]
    )
    anomaly = (
        when(~is_valid, "missing")
        .when(views < previous.view_counts, "fell")
        .when(
            (col("usual_rate") > 0) & (col("rate") > spike_factor * col("usual_rate")),
            "leap",
        )
    )
    return (
        get_daily_readings(snapshots, "view_counts")
        .withColumn("previous", last_valid)
        .filter(previous.isNotNull())
        .withColumn("rate", rate)
        .withColumn("usual_rate", median_rate)
        .select(
            *TITLE_DAY_KEY,
            anomaly.alias("anomaly"),
            views,
            previous.view_counts.alias("previous_views"),
        )
        .filter(col("anomaly").isNotNull())
    )


def compute_view_curves(snapshots: DataFrame, max_age: int = 30) -> DataFrame:
    """Compute exact view quartiles per category and age up to ``max_age`` days, as a benchmark for new uploads."""
    readings = get_readings_with_views(snapshots, "like_counts", "category").withColumn(
        "age_days", age_days()
    )
    quartiles = {"p25_views": 0.25, "median_views": 0.5, "p75_views": 0.75}
    sums = {
        "titles": lit(1),
        "likes": coalesce("like_counts", lit(0)),
        "views": col("view_counts"),
    }
    keys = ["category", "age_days"]
    curves = exact_quantiles(
        readings.filter(col("age_days").between(0, max_age)),
        keys,
        "view_counts",
        quartiles,
        sums,
    )
    return curves.select(
        *keys, "titles", *quartiles, (col("likes") / col("views")).alias("like_rate")
    )


def fit_power_laws(
    snapshots: DataFrame, max_age: int = 60, min_points: int = 5, horizon: int = 90
) -> DataFrame:
    """Fit ln(views) = intercept + exponent * ln(age) per title up to ``max_age``, and forecast views at ``horizon``."""
    log_views = ln("view_counts")
    log_age = ln("age")
    has_variance = (F.min("age") < F.max("age")) & (
        F.min("view_counts") < F.max("view_counts")
    )
    return (
        get_readings_with_views(snapshots)
        .withColumn("age", age_days())
        .filter(col("age").between(1, max_age))
        .groupBy(*TITLE_KEY)
        .agg(
            count("*").alias("points"),
            regr_intercept(log_views, log_age).alias("intercept"),
            regr_slope(log_views, log_age).alias("exponent"),
            regr_r2(log_views, log_age).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("points") >= min_points))
        .withColumn(
            f"views_at_{horizon}",
            exp(col("intercept") + col("exponent") * math.log(horizon)),
        )
        .drop("varies")
    )


def _delta_from_previous(metric: str) -> Column:
    return col(metric) - lag(metric).over(title_window())


def _days_since_previous() -> Column:
    return datediff("extraction_date", lag("extraction_date").over(title_window()))
