"""Readers for the directories that collectors and jobs write to. They return the same columns as the Parquet datasets.

Collectors write one file per day, at ``KEY/NAME``. This library's jobs write partitioned part files,
at ``column=DAY/column=KEY/part-...``. Readers support both layouts in the same directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from snaptide import filesystem
from snaptide.session import unless_set

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a file stream skips files whose modification time is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"

# The partition directory value that Spark writes for an empty string.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def recursive_file_reader(
    spark: SparkSession, stream: bool
) -> DataFrameReader | DataStreamReader:
    """Return a batch or streaming reader with recursive file lookup enabled."""
    reader = (
        spark.readStream.option("maxFileAge", _MAX_FILE_AGE) if stream else spark.read
    )
    return reader.option("recursiveFileLookup", True)


def read_whole_files(
    spark: SparkSession, landing_dir: str, subdir: str, stream: bool = False
) -> DataFrame:
    """Read each UTF-8 file under ``landing_dir/subdir`` as one row, with its path relative to ``landing_dir``.

    Spark skips empty files. Batch reads add them from the file listing, with a null ``modified_at``; streaming
    reads omit them. Both ignore names that start with a dot or an underscore.
    """
    with unless_set(spark, filesystem.get_listing_config(spark)):
        scan_df = (
            recursive_file_reader(spark, stream)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(f"{landing_dir}/{subdir}")
        )
    files_df = scan_df.select(
        _relative_path(col("_metadata.file_path"), spark, landing_dir).alias(
            "file_path"
        ),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )
    if stream:
        return files_df
    empty_files_df = (
        _list_input_files(scan_df, landing_dir)
        .join(files_df, "file_path", "left_anti")
        .withColumn("content", lit(""))
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)


class TickFolder:
    """A reader for the daily tick files in ``tick_dir``. If ``file_names`` is given, only those files are read."""

    def __init__(
        self,
        spark: SparkSession,
        tick_dir: str,
        file_names: Sequence[str] | None = None,
    ):
        self._folder = tick_dir
        self._file_names = file_names
        paths = [tick_dir]
        if file_names is not None and all(map(filesystem.is_plain_name, file_names)):
            patterns = [
                f"{tick_dir}/{prefix}{name}"
                for name in sorted(set(file_names))
                for prefix in ("*/", "file_name=")
            ]
            paths = [
                pattern for pattern in patterns if filesystem.exists(spark, pattern)
            ]
        self._scan = spark.read.text(paths, recursiveFileLookup=True)

    def lines(self) -> DataFrame:
        """Return ``symbol``, ``file_name`` and ``line`` for each line. Large files are split across tasks."""
        path = _relative_path(
            col("_metadata.file_path"), self._scan.sparkSession, self._folder
        )
        lines_df = self._locate(
            self._scan.select(path.alias("file_path"), col("value").alias("line"))
        )
        return lines_df.filter(col("symbol").isNotNull()).select(
            "symbol", "file_name", "line"
        )

    def files(self) -> DataFrame:
        """List each ``file_path``, including empty files. ``symbol`` and ``file_name`` are null for unknown layouts."""
        return self._locate(_list_input_files(self._scan, self._folder))

    def _locate(self, df: DataFrame) -> DataFrame:
        segments = split("file_path", "/")
        partition_values = parse_partition_values(
            col("file_path"), "file_name", "symbol"
        )
        parsed_df = df.withColumns(
            {
                "symbol": when(size(segments) == 2, get(segments, 0)).otherwise(
                    partition_values["symbol"]
                ),
                "file_name": when(size(segments) == 2, get(segments, 1)).otherwise(
                    partition_values["file_name"]
                ),
            }
        )
        if self._file_names is None:
            return parsed_df
        return parsed_df.filter(
            col("file_name").isNull() | col("file_name").isin(list(self._file_names))
        )


def parse_partition_values(path: Column, *names: str) -> dict[str, Column]:
    """Extract unescaped partition values from a path like ``name=VALUE/.../part-...``, or nulls if it doesn't match."""
    pattern = r"\A" + "".join(f"{name}=([^/]+)/" for name in names) + r"part-[^/]+\z"
    values = {
        name: _unescape(regexp_extract(path, pattern, group))
        for group, name in enumerate(names, 1)
    }
    return {
        name: when(value == HIVE_DEFAULT_PARTITION, "").when(value != "", value)
        for name, value in values.items()
    }


def _list_input_files(scan_df: DataFrame, root: str) -> DataFrame:
    return filesystem.list_input_files(scan_df).select(
        _relative_path(col("uri"), scan_df.sparkSession, root).alias("file_path")
    )


def _relative_path(uri: Column, spark: SparkSession, root: str) -> Column:
    file_system, path = filesystem.resolve_path(spark, root)
    depth = file_system.makeQualified(path).depth()
    return _unescape(
        regexp_replace(uri, rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", "")
    )


def _unescape(text: Column) -> Column:
    # Escape plus signs first: they are literal in a path, but URL decoding would turn them into spaces.
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
