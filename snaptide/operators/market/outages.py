"""Sessionize each symbol's failed polls into outages.

A failure extends the current outage if it occurs before the previous failure's ``quiet_until``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    lead,
    timestamp_micros,
    unix_micros,
    when,
)

from snaptide.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div
from snaptide.operators.market.polls import HTTP_OK

_HTTP_TOO_MANY_REQUESTS = 429
_COUNT_COLUMNS = ("failed_polls", "timeouts", "throttled")


def bucket_failed_polls(polls: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate failed polls into time buckets of ``gap_seconds``, which bounds the rows per symbol and day."""
    micros = unix_micros("fetched_at")
    status = col("status_code")
    day = date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int")).alias(
        "utc_date"
    )
    failed = polls.filter(~status.eqNullSafe(HTTP_OK))
    return failed.groupBy(
        "symbol",
        day,
        floor_div(micros, gap_seconds * MICROS_PER_SECOND).alias("period"),
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("failed_polls"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status == _HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        timestamp_micros(F.max(micros) + gap_seconds * MICROS_PER_SECOND).alias(
            "quiet_until"
        ),
    )


def unite_within_days(spells: DataFrame) -> DataFrame:
    """Merge failure intervals into outages split at UTC midnight. The input may include already merged outages."""
    return _merge_failure_intervals(spells, "utc_date")


def merge_outages_across_days(outages: DataFrame) -> DataFrame:
    """Merge outages that span midnight.

    Only a day's first and last outage can continue into another day, so only those are compared across days.
    """
    day_window = Window.partitionBy("symbol", "utc_date").orderBy("started_at")
    is_interior = (
        lag("started_at").over(day_window).isNotNull()
        & lead("started_at").over(day_window).isNotNull()
    )
    keyed_outages = outages.withColumn("inner_day", when(is_interior, col("utc_date")))
    return _merge_failure_intervals(keyed_outages, "inner_day").drop(
        "inner_day", "quiet_until"
    )


def _merge_failure_intervals(spells: DataFrame, partition_col: str) -> DataFrame:
    window = Window.partitionBy("symbol", partition_col).orderBy(
        "started_at", "ended_at"
    )
    prev_quiet_until = F.max("quiet_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("opens_outage", col("started_at") >= prev_quiet_until)
        .withColumn("outage_no", count_if("opens_outage").over(window))
        .groupBy("symbol", partition_col, "outage_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("quiet_until").alias("quiet_until"),
        )
        .drop("outage_no")
    )
