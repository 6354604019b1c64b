"""Multiset operations on rows without a key, where duplicate counts matter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_CHUNK = 100_000


def multiset_difference(
    df: DataFrame, other: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Subtract ``other`` from ``df`` as multisets, preserving duplicates. Comparison is null-safe.

    ``exceptAll`` returns the same rows, but builds all copies of a row in a single task's memory.
    Here, a row with more than ``chunk`` copies is first split into chunks and repartitioned across tasks.
    """
    columns = df.columns
    copies = col("copies")
    net_counts = (
        df.withColumn("copies", lit(1))
        .unionByName(other.select(*columns, lit(-1).alias("copies")))
        .groupBy(*columns)
        .agg(F.sum(copies).alias("copies"))
    )
    skewed_chunks = (
        net_counts.filter(copies > chunk)
        .withColumn("start", explode(sequence(lit(0), copies - 1, lit(chunk))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "start", *columns)
        .select(*columns, least(copies - col("start"), lit(chunk)).alias("copies"))
    )
    chunks = net_counts.filter(copies.between(1, chunk)).unionByName(skewed_chunks)
    return chunks.withColumn("copy_no", explode(sequence(lit(1), copies))).select(
        *columns
    )
