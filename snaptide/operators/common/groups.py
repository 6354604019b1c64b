"""Per-group ranking and join helpers that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from snaptide.workspace import materialize, materialized


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with a ``summary`` aggregated by the same keys.

    By default Spark reuses the aggregation's shuffle for the join, which prevents splitting skewed partitions.
    The rebalance hint adds a separate shuffle, so AQE can broadcast the summary if it is small or split hot keys if not.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as ``groupBy`` compares them. The left key columns are kept."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, avoiding the single task per group that a window would use.

    Range partitioning spreads a large group over many partitions. A row's number is its position within its
    partition plus the group's row count in earlier partitions. Range boundaries are sampled, which scans
    the input an extra time and is non-deterministic, so both the input and the sorted output are materialized.
    """
    position_columns = {
        "range_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    with materialized(rows) as source:
        ordered = source.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        indexed = materialize(ordered.withColumns(position_columns))
    partition_stats = indexed.groupBy(*keys, "range_no").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("range_no"))
    offsets = partition_stats.select(
        *keys, "range_no", (cumulative_count - col("last")).alias("shift")
    )
    return (
        null_safe_join(indexed, offsets, [*keys, "range_no"])
        .withColumn(output_col, col("serial") + col("shift"))
        .drop("range_no", "serial", "shift")
    )
