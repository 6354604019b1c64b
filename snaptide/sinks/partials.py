"""Incremental aggregate tables, where each batch appends only its own partial aggregates."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snaptide import filesystem
from snaptide.operators.common.bags import multiset_difference
from snaptide.sinks.files import ParquetTable
from snaptide.workspace import materialized

MIN_WRITES_TO_COMPACT = 16


class PartialAggregateTable:
    """A table of partial aggregates that are appended per batch and merged on read by ``combine``.

    ``combine`` must accept its own output and be associative and commutative.
    A partition is compacted once it has doubled in size, so each row is rewritten about once, amortized.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.parts = ParquetTable(spark, path, f"{columns}, batch string", [partition])
        self._combine = combine

    def read(self) -> DataFrame:
        """Return the merged aggregates of all batches so far."""
        return self._combine(self.parts.read().drop("batch"))

    def add(self, df: DataFrame, batch: str) -> None:
        """Append a batch's partial aggregates. Retrying the latest ``batch`` appends only the missing rows.

        Parquet footer statistics let the check for already written rows skip other batches' files.
        """
        self.parts.finish_swaps()
        is_current_batch = col("batch").eqNullSafe(batch)
        with materialized(
            self.parts.conform(self._combine(df).withColumn("batch", lit(batch)))
        ) as partials_df:
            partitions = [
                value
                for (value,) in partials_df.select(*self.parts.partition_by)
                .distinct()
                .collect()
            ]
            written_df = self.parts.read_partitions(partitions).filter(is_current_batch)
            self.parts.append(
                partials_df
                if written_df.isEmpty()
                else multiset_difference(partials_df, written_df)
            )

        if partitions_to_compact := list(filter(self._has_doubled, partitions)):
            existing_df = self.parts.read_partitions(partitions_to_compact)
            compacted_df = self._combine(
                existing_df.filter(~is_current_batch).drop("batch")
            ).withColumn("batch", lit(""))
            self.parts.replace_partitions(
                compacted_df.unionByName(existing_df.filter(is_current_batch))
            )

    def _has_doubled(self, partition: object) -> bool:
        bytes_by_write = Counter()
        for name, size in filesystem.get_file_sizes(
            self.parts.spark, f"{self.parts.folder(partition)}/part-*"
        ).items():
            # Spark names its output files part-<task ID>-<write ID>-...
            bytes_by_write[name.split("-")[2]] += size
        sizes = bytes_by_write.values()
        return len(sizes) >= MIN_WRITES_TO_COMPACT and sum(sizes) >= 2 * max(sizes)
