"""Partitioned Parquet and CSV tables on any file system that Spark can write to."""

import re
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from snaptide import filesystem
from snaptide.operators.common.groups import join_summary
from snaptide.session import unless_set
from snaptide.sinks.base import Table

# Maximum number of partition values to collect into a filter. Above this, partitions are matched with a join.
MAX_LISTED_PARTITIONS = 10_000

# Up to this many partitions are read directly by path, if their values need no escaping, to avoid a full listing.
_MAX_NAMED_PARTITIONS = 32

# Writing small files is dominated by the cost of opening them, so even small writes benefit from using all cores.
SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Quotes are escaped by doubling. There is no other escape character.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
CSV_EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def hash_shard(key: str, shards: int) -> Column:
    """Hash ``key`` to a shard number, for partitioning tables that have no immutable date column."""
    return pmod(xxhash64(key), lit(shards)).cast("int")


@dataclass(frozen=True)
class BucketSpec:
    """An innermost partition level of ``count`` hash buckets on ``key``. It is not exposed to readers as a column."""

    key: str
    count: int


@dataclass
class FileTable(Table):
    """A file-based table with one directory level per ``partition_by`` column. These columns must not be null.

    Reads are pruned on the first partition column, which should be a date or similarly coarse. Overwrites
    always replace whole partitions, and only after the new files are complete. With ``rebalance``, rows are
    shuffled so that a small partition gets one file and a large one is split across tasks. With
    ``buckets``, an operation on one key neither reads nor rewrites the other buckets of its partitions.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    buckets: BucketSpec | None = None

    def __post_init__(self) -> None:
        if re.search(r"[\\{}\[\]*?]", self.path):
            raise ValueError(
                f"Spark would read {self.path} as a pattern. Choose a path without wildcards."
            )

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.folder("*"))

    def read(self) -> DataFrame:
        return self._scan({"*": "*"})

    def read_near(self, df: DataFrame) -> DataFrame:
        partition_col = self.partition_by[0]
        partitions_df = df.groupBy(partition_col).agg(
            collect_set(self._bucket() if self.buckets else lit(0))
        )
        partitions = partitions_df.limit(MAX_LISTED_PARTITIONS + 1).collect()
        if len(partitions) > MAX_LISTED_PARTITIONS:
            return join_summary(
                self.read(), partitions_df, [partition_col], "left_semi"
            ).select(*self.schema.names)
        return self._read(
            {value: _bucket_glob(buckets) for value, buckets in partitions}
        )

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``."""
        return self._read(dict.fromkeys(values, "*"))

    def read_from(self, df: DataFrame, day: str) -> DataFrame:
        """Read each bucket in ``df`` from its earliest ``day`` onward. The table must be partitioned by date."""
        start_dates = (
            df.groupBy(self._bucket()).agg(F.min(day).cast("string")).collect()
        )
        dates = (
            name.partition("=")[2]
            for name in filesystem.get_file_sizes(self.spark, self.folder("*"))
        )
        buckets_by_date = {
            date: [bucket for bucket, start in start_dates if start <= date]
            for date in dates
        }
        return self._scan(
            {
                date: _bucket_glob(buckets)
                for date, buckets in buckets_by_date.items()
                if buckets
            }
        )

    def folder(self, name: object) -> str:
        """Return the directory for one value of the first partition column."""
        return f"{self.path}/{self.partition_by[0]}={name}"

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket so that a small bucket is written by one task and a large one by many."""
        return (
            df.withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .drop("bucket")
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, "overwrite")

    def replace_slices(self, df: DataFrame, slices_df: DataFrame) -> None:
        """Replace the existing rows that match a row of ``slices_df`` with ``df``.

        A slice is a subset of a partition, such as one channel on one day. ``slices_df`` lists the slices
        present in ``df``, which the caller usually knows without evaluating ``df``.
        """
        self.finish_swaps()
        if self.exists():
            df = self.conform(df).unionByName(self.neighbours(slices_df))
        self.replace_partitions(df)

    def neighbours(self, slices_df: DataFrame) -> DataFrame:
        """Return the existing rows that share a partition with ``slices_df`` but match none of its slices."""
        return join_summary(
            self.read_near(slices_df), slices_df, slices_df.columns, "left_anti"
        )

    def merge(
        self, df: DataFrame, combine_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``df`` by applying ``combine_fn`` to their existing and new rows."""
        self.finish_swaps()
        if self.exists():
            df = self.conform(df).unionByName(self.read_near(df))
        self.replace_partitions(combine_fn(df))

    def finish_swaps(self) -> None:
        """Recover missing partitions that an interrupted write had fully staged but not committed.

        Spark overwrites a partition by deleting it and renaming the staged one, so a crash between the two would
        lose the existing rows that were being rewritten. Only the table's writer may call this, before it reads.
        """
        partition_glob = "".join(f"/{level}=*" for level in self._levels())
        for success_marker in filesystem.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            staging_dir = success_marker.rpartition("/")[0]
            for staged_path in filesystem.glob_paths(
                self.spark, staging_dir + partition_glob
            ):
                target_path = self.path + staged_path.removeprefix(staging_dir)
                if not filesystem.exists(self.spark, target_path):
                    filesystem.make_directory(
                        self.spark, target_path.rpartition("/")[0]
                    )
                    filesystem.rename_path(self.spark, staged_path, target_path)

    def _levels(self) -> list[str]:
        return [*self.partition_by, *(["bucket"] if self.buckets else [])]

    def _bucket(self) -> Column:
        return hash_shard(self.buckets.key, self.buckets.count)

    def _check_buckets(self) -> None:
        """Raise if the table was written with a different bucket count, as keys would map to the wrong buckets."""
        if (
            self.buckets
            and not filesystem.exists(self.spark, self._bucket_marker())
            and self.exists()
        ):
            raise ValueError(
                f"{self.path} was not written with {self.buckets.count} buckets."
            )

    def _bucket_marker(self) -> str:
        return f"{self.path}/_{self.buckets.count}_buckets"

    def _read(self, buckets_by_value: Mapping[object, str]) -> DataFrame:
        globs = {str(value): buckets for value, buckets in buckets_by_value.items()}
        if (self.buckets or len(globs) <= _MAX_NAMED_PARTITIONS) and all(
            map(filesystem.is_plain_name, globs)
        ):
            return self._scan(globs)
        return self.read().filter(
            col(self.partition_by[0]).isin(list(buckets_by_value))
        )

    def _scan(self, buckets_by_partition: Mapping[str, str]) -> DataFrame:
        """Read the partitions and buckets that match the given glob patterns."""
        self._check_buckets()
        subpartition_glob = "".join(f"/{column}=*" for column in self.partition_by[1:])
        patterns = (
            self.folder(name)
            + subpartition_glob
            + (f"/bucket={buckets}" if self.buckets else "")
            for name, buckets in sorted(buckets_by_partition.items())
        )
        paths = [
            pattern for pattern in patterns if filesystem.exists(self.spark, pattern)
        ]
        if not paths:
            return self.empty()
        with unless_set(self.spark, filesystem.get_listing_config(self.spark)):
            df = self._load(self.spark.read.option("basePath", self.path), paths)
        return self._with_empty_texts(df)

    def _with_empty_texts(self, df: DataFrame) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        string_cols = [
            name
            for name in self.partition_by
            if isinstance(self.schema[name].dataType, StringType)
        ]
        return df.withColumns(
            {name: coalesce(name, lit("")) for name in string_cols}
        ).select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str) -> None:
        df = self.conform(df)
        partition_cols = self._levels()
        if self.buckets:
            self._check_buckets()
            filesystem.make_directory(self.spark, self._bucket_marker())
            df = df.withColumn("bucket", self._bucket())
        if self.rebalance:
            df = df.hint("rebalance", *partition_cols)
        sorted_df = self._encode(df).sortWithinPartitions(
            *partition_cols, *self.sort_by
        )
        writer = (
            sorted_df.write.mode(mode)
            .partitionBy(*partition_cols)
            .options(**filesystem.get_write_options())
        )
        with unless_set(df.sparkSession, SMALL_TASKS):
            self._save(writer.option("partitionOverwriteMode", "dynamic"))

    def _encode(self, df: DataFrame) -> DataFrame:
        return df

    @abstractmethod
    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame: ...

    @abstractmethod
    def _save(self, writer: DataFrameWriter) -> None: ...


class ParquetTable(FileTable):
    """A Parquet table for internal use by the jobs."""

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. The table must be partitioned by a single date column."""
        (partition_col,) = self.partition_by
        stale_partitions = (
            self.read()
            .select(partition_col)
            .subtract(df.select(partition_col).distinct())
            .collect()
        )
        self.replace_partitions(df)
        for (day,) in stale_partitions:
            self.empty().drop(partition_col).write.mode("overwrite").parquet(
                self.folder(day)
            )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema(self.schema).parquet(*paths)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)


@dataclass
class CsvTable(FileTable):
    """A table of UTF-8 CSV files with headers, for external tools. Values round-trip, but empty strings become null.

    ``headings`` maps column names to their header names in the files. ``multiline`` allows line breaks
    in values, but makes files unsplittable, so each is read by a single task.
    """

    headings: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    def _encode(self, df: DataFrame) -> DataFrame:
        return self._times_as_text(df).withColumnsRenamed(dict(self.headings))

    def _times_as_text(self, df: DataFrame) -> DataFrame:
        # Casting to string formats a timestamp as 2025-01-06 09:15:00, with fractional seconds only if nonzero.
        timestamp_cols = [
            column.name
            for column in self.schema
            if isinstance(column.dataType, TimestampNTZType)
        ]
        return df.withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        fields = [
            StructField(self.headings.get(column.name, column.name), column.dataType)
            for column in self.schema
        ]
        reader = reader.schema(StructType(fields)).options(**CSV_DIALECT)
        df = reader.csv(
            paths, multiLine=self.multiline, mode="FAILFAST", enforceSchema=False
        )
        return df.withColumnsRenamed(
            {header_name: name for name, header_name in self.headings.items()}
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer.options(**CSV_DIALECT, **CSV_EXACT_TEXT).csv(self.path)


def _bucket_glob(buckets: Sequence[int]) -> str:
    return "{" + ",".join(map(str, buckets)) + "}"
