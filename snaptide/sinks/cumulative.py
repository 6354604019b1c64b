"""Cumulative table sink, with an index mapping each channel's extraction dates to partitions."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    broadcast,
    col,
    collect_set,
    octet_length,
    rank,
    size,
    year,
)

from snaptide import schemas
from snaptide.operators.common.groups import join_summary
from snaptide.sinks.files import BucketSpec, ParquetTable
from snaptide.workspace import CheckpointScope

_STORED_DAY = ["channel_id", "run_date", "extraction_date"]

# Broadcast the per-channel run date lists up to this size. Above it, fall back to a shuffle join.
_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_LIST, _BYTES_PER_DATE = 64, 4


class CumulativeTable(ParquetTable):
    """Cumulative Parquet table partitioned by ``run_date`` and channel bucket.

    The index has one row per channel, run date and extraction date. It is append-only and written before the
    data, so an interrupted write can leave stale entries but never missing ones. Readers validate its entries.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: BucketSpec):
        # Jobs repartition with ``by_bucket`` themselves, if possible before histories are exploded into daily rows.
        sort_cols = ("channel_id", "publish_date")
        super().__init__(
            spark,
            path,
            schemas.CUMULATIVE,
            ["run_date"],
            sort_cols,
            rebalance=False,
            buckets=buckets,
        )
        index_schema = (
            "channel_id string, run_date date, extraction_date date, year int"
        )
        self.index = ParquetTable(spark, f"{path}_index", index_schema, ["year"])

    def append(self, df: DataFrame) -> None:
        self._complete_index()
        self._add_to_index(df)
        super().append(self.by_bucket(df))

    def replace_runs(self, df: DataFrame, runs: DataFrame) -> None:
        """Overwrite the rows matching ``runs`` on ``channel_id`` and ``run_date`` with the merged rows in ``df``."""
        self._complete_index()
        self._add_to_index(runs.withColumn("extraction_date", col("run_date")))
        self.replace_slices(df, runs)

    def neighbours(self, slices: DataFrame) -> DataFrame:
        return self._filter_by_runs(slices, "left_anti")

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows matching ``runs`` on ``channel_id`` and ``run_date``."""
        return self._filter_by_runs(runs, "left_semi")

    def previous_rows(self, runs: DataFrame, checkpoints: CheckpointScope) -> DataFrame:
        """Read the previous state for each run in ``runs``, with that run's date as ``next_run``.

        The previous state is the channel's rows for its latest earlier extraction date, with no lookback limit,
        unless another run in ``runs`` falls in between or has overwritten them. No other partitions are scanned.
        """
        self.finish_swaps()
        self._complete_index()
        candidates = self.index.read().select(*_STORED_DAY)
        while True:
            base_days = checkpoints.write(_find_base_days(candidates, runs))
            existing_df = self.read_near(base_days)
            stale_entries = base_days.join(
                existing_df.select(*_STORED_DAY).distinct(), _STORED_DAY, "left_anti"
            )
            if stale_entries.isEmpty():
                return join_summary(existing_df, base_days, _STORED_DAY)
            candidates = checkpoints.write(
                candidates.join(stale_entries, _STORED_DAY, "left_anti"),
                replacing=candidates,
            )

    def _filter_by_runs(self, runs: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join on ``runs``, broadcasting per-channel run dates when small enough to avoid a shuffle."""
        channel = col("listed_channel")
        run_dates = col("run_dates")
        by_channel = runs.groupBy(col("channel_id").alias("listed_channel"))
        lookup_df = by_channel.agg(collect_set("run_date").alias("run_dates"))
        estimated_bytes = (
            _BYTES_PER_LIST + octet_length(channel) + _BYTES_PER_DATE * size(run_dates)
        )
        if (
            lookup_df.agg(F.sum(estimated_bytes)).first()[0] or 0
        ) > _MAX_BROADCAST_BYTES:
            return join_summary(self.read_near(runs), runs, runs.columns, how)
        join_condition = (col("channel_id") == channel) & array_contains(
            run_dates, col("run_date")
        )
        return self.read_near(runs).join(broadcast(lookup_df), join_condition, how)

    def _save(self, writer: DataFrameWriter) -> None:
        # Use zstd: each day repeats the full histories, making this by far the largest and most rewritten table.
        writer.parquet(self.path, compression="zstd")

    def _complete_index(self) -> None:
        if not self.index.exists() and self.exists():
            self._add_to_index(self.read())

    def _add_to_index(self, df: DataFrame) -> None:
        index_entries = df.select(*_STORED_DAY).dropna().distinct()
        self.index.append(index_entries.withColumn("year", year("run_date")))


def _find_base_days(index_entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each run to the index entries for its previous state. An entry only matches the first run after it."""
    extraction_date = col("extraction_date")
    run_dates = col("run_dates")
    runs_by_channel = runs.groupBy("channel_id").agg(
        collect_set("run_date").alias("run_dates")
    )
    is_replaced = (col("run_date") < col("next_run")) & array_contains(
        run_dates, col("run_date")
    )
    return (
        index_entries.join(runs_by_channel, "channel_id")
        .withColumn(
            "next_run",
            array_min(F.filter(run_dates, lambda run_date: run_date > extraction_date)),
        )
        .filter(col("next_run").isNotNull() & ~is_replaced)
        .withColumn(
            "recency",
            rank().over(
                Window.partitionBy("channel_id", "next_run").orderBy(
                    extraction_date.desc()
                )
            ),
        )
        .filter(col("recency") == 1)
        .select(*_STORED_DAY, "next_run")
        .distinct()
    )
