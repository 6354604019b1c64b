"""Time series windows and as-of joins that avoid sorting a whole series in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    explode,
    last,
    least,
    row_number,
    sequence,
    struct,
)

from snaptide.functions.clock import floor_div

_BLOCK_SIZE_IN_TOLERANCES = 12


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window ``columns`` that use at most ``reach`` preceding or following rows in each series of ``keys``.

    ``block`` partitions a series into time ranges and must be non-decreasing along ``order``. Interior rows
    are computed within their block. Only the few rows near block boundaries go through a second, cross-block
    window, whose size depends on the number of blocks rather than the number of rows.
    """
    block_window = Window.partitionBy("block", *keys).orderBy(*order)
    block_size = count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    position = row_number().over(block_window)
    with_margin = df.withColumn("block", block).withColumn(
        "margin", least(position - 1, block_size - position)
    )

    margin = col("margin")
    interior_rows = with_margin.withColumns(dict(columns(block_window))).filter(
        margin >= reach
    )
    series_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = (
        with_margin.filter(margin < 2 * reach)
        .withColumns(dict(columns(series_window)))
        .filter(margin < reach)
    )
    return interior_rows.unionByName(boundary_rows).drop("block", "margin")


def as_of_join(
    lookups: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: int,
) -> DataFrame:
    """Match each distinct key and time in ``lookups`` to the latest reading at most ``tolerance`` before it.

    Both sides must have ``keys`` and the integer column ``time``, on which ``readings`` must be unique. The
    result has these columns, ``read_at`` and the reading's other columns. Unmatched lookups are dropped.
    Both sides are unioned and sorted within time blocks, which avoids a many-to-many range join.
    """
    value_columns = [name for name in readings.columns if name not in (*keys, time)]
    block_width = max(tolerance, 1) * _BLOCK_SIZE_IN_TOLERANCES
    timestamp = col(time)
    reading_rows = readings.select(
        *keys,
        time,
        struct(timestamp.alias("read_at"), *value_columns).alias("reading"),
        explode(
            sequence(
                floor_div(timestamp, block_width),
                floor_div(timestamp + tolerance, block_width),
            )
        ).alias("block"),
    )
    lookup_rows = (
        lookups.select(*keys, time)
        .distinct()
        .withColumn("block", floor_div(timestamp, block_width))
    )

    is_lookup = col("reading").isNull()
    cumulative_window = (
        Window.partitionBy("block", *keys)
        .orderBy(time, is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        reading_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .withColumn("latest", last("reading", ignorenulls=True).over(cumulative_window))
        .filter(is_lookup & (timestamp - col("latest.read_at") <= tolerance))
        .select(*keys, time, "latest.*")
    )
