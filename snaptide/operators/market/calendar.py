"""Trading calendar operators."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from snaptide.functions.clock import is_weekday


def distinct_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the deduplicated holiday dates. There are at most 366 a year, so they are safe to broadcast."""
    return broadcast(holidays.select("holiday_date").distinct())


def with_holiday_flag(rows: DataFrame, day: Column, holidays: DataFrame) -> DataFrame:
    """Add an ``is_holiday`` column that is true when ``day`` is a holiday."""
    joined = rows.join(
        distinct_holiday_dates(holidays), day == col("holiday_date"), "left"
    )
    return joined.withColumn("is_holiday", col("holiday_date").isNotNull()).drop(
        "holiday_date"
    )


def exclude_holidays(rows: DataFrame, day: Column, holidays: DataFrame) -> DataFrame:
    """Return the rows whose ``day`` is not a holiday."""
    return rows.join(
        distinct_holiday_dates(holidays), day == col("holiday_date"), "left_anti"
    )


def with_last_trading_day(
    rows: DataFrame, day: str, holidays: DataFrame, output_col: str
) -> DataFrame:
    """Add the latest trading day on or before ``day`` as ``output_col``, handling market closures of any length."""

    def last_weekday(as_of: Column) -> Column:
        return date_sub(as_of, greatest(F.weekday(as_of) - calendar.FRIDAY, lit(0)))

    # A closure is a run of holidays separated only by weekends. The calendar is small enough for a single partition.
    holiday = col("holiday_date")
    date_window = Window.orderBy("holiday_date")
    prev_day = last_weekday(date_sub(holiday, 1))
    closures = holidays.select(holiday).filter(is_weekday(holiday)).distinct()
    closures = closures.withColumn(
        "open_eve", when(~lag(holiday).over(date_window).eqNullSafe(prev_day), prev_day)
    )
    closures = broadcast(
        closures.select(holiday, F.max("open_eve").over(date_window).alias("last_open"))
    )

    weekday = last_weekday(col(day))
    joined = rows.join(closures, weekday == holiday, "left")
    return joined.withColumn(output_col, coalesce("last_open", weekday)).drop(
        "holiday_date", "last_open"
    )


def explode_trading_days(
    rows: DataFrame, start_date: date, end_date: date, holidays: DataFrame
) -> DataFrame:
    """Explode each row into one row per trading day (``trade_date``) from ``start_date`` to ``end_date`` inclusive."""
    day = col("trade_date")
    exploded = rows.withColumn(
        "trade_date", explode(sequence(lit(start_date), lit(end_date)))
    )
    return exclude_holidays(exploded.filter(is_weekday(day)), day, holidays)
