"""Exact ranks and quantiles of integers, for groups too large for one task.

Spark's ``percentile`` and ``rank`` shuffle all of a group's values to one task. Here, quantiles use value
counts split into fixed-width buckets, with one window within each bucket and another over the bucket
totals. Ranks use a range-partitioned sort, in which only the partition sizes are combined in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, rand, shiftright, when

from snaptide.operators.common.groups import (
    join_summary,
    null_safe_join,
    with_row_numbers,
)
from snaptide.workspace import materialize

_BUCKET_BITS = 16


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the named ``quantiles`` of ``value_col`` per group, ignoring nulls, and any ``sums`` in the same pass.

    For n sorted values indexed from 0, quantile q is at position q(n - 1), with linear interpolation.
    """
    sums = sums or {}
    counts = df.groupBy(value_col, *keys).agg(
        count(value_col).alias("occurrences"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("at_most") > position, col(value_col))).cast("double")

    def quantile(probability: float) -> Column:
        position = (col("group_size") - 1) * float(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        _with_cumulative_counts(materialize(counts), keys, value_col)
        .groupBy(*keys)
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank equal to one plus the number of rows with a greater ``value_col``, which must not be null."""
    numbered = with_row_numbers(
        df.withColumn("lot", rand()), [], [desc(value_col), "lot"], "row_no"
    )
    ranks = numbered.groupBy(value_col).agg(F.min("row_no").alias(output_col))
    return join_summary(numbered, ranks, [value_col]).select(*df.columns, output_col)


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative sum of ``occurrences`` in value order as ``at_most``, and the total as ``group_size``."""
    bucketed = counts.withColumn("band", shiftright(value_col, _BUCKET_BITS))
    group_window = Window.partitionBy(*keys)
    bucket_totals = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("occurrences").alias("band_size"))
        .select(
            *keys,
            "band",
            (
                F.sum("band_size").over(group_window.orderBy("band")) - col("band_size")
            ).alias("below_band"),
            F.sum("band_size").over(group_window).alias("group_size"),
        )
    )
    bucket_running_count = F.sum("occurrences").over(
        Window.partitionBy("band", *keys).orderBy(value_col)
    )
    return (
        null_safe_join(
            bucketed.withColumn("in_band", bucket_running_count),
            bucket_totals,
            ["band", *keys],
        )
        .withColumn("at_most", col("below_band") + col("in_band"))
        .drop("band", "below_band", "in_band")
    )
