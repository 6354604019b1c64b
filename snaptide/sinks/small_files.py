"""CSV tables partitioned by day and key, a layout that produces a very large number of small files.

Spark's driver commits each written partition and tracks every file it reads. On a mounted file system, Hadoop
may also spawn a process for each new file and directory. On such file systems, executors do this work instead.
"""

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, groupby, islice
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    to_csv,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptide import filesystem
from snaptide.session import unless_set
from snaptide.sinks.files import CSV_DIALECT, CSV_EXACT_TEXT, SMALL_TASKS, CsvTable
from snaptide.sinks.folders import concat_text_by_path
from snaptide.sources.folders import HIVE_DEFAULT_PARTITION
from snaptide.workspace import CheckpointScope

# Partitions with more rows than this are overwritten by Spark's writer, which splits them across tasks.
ROWS_PER_TASK = 250_000

_FILES_PER_BATCH = 1_000
_BYTES_PER_BATCH = 8 << 20

_PARTS_SCHEMA = "path string, part string, stored_files bigint"

# Characters that Spark escapes in partition directory names, excluding the percent sign and the slash.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#'*:=?\\{\[\]^]""")

RecordBatches = Iterator[pa.RecordBatch]


class KeyedCsvTable(CsvTable):
    """A table with the same file layout as ``CsvTable``. All files are fully staged before any is committed."""

    def append(self, df: DataFrame) -> None:
        root = filesystem.mounted_path(self.spark, self.path)
        if root is None:
            super().append(df)
            return
        with_path_df = self._with_path(df)
        with _temp_dir(root) as staging_dir, CheckpointScope() as checkpoints:
            with unless_set(df.sparkSession, SMALL_TASKS):
                parts_df = checkpoints.write(
                    self._write_parts(
                        with_path_df.hint("rebalance", "path"), root, staging_dir
                    )
                )
            _commit_parts(parts_df, root, replace=False)

    def replace_partitions(
        self,
        df: DataFrame,
        counts_df: DataFrame | None = None,
        source: Self | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``counts_df`` optionally gives each partition's ``row_count``, to avoid evaluating ``df`` just to count it.
        ``source`` is an optional table with the same layout, in which these partitions contain exactly ``df``. If both
        tables are on mounted file systems, tasks copy its files directly instead of shuffling and re-encoding the rows.
        """
        root = filesystem.mounted_path(self.spark, self.path)
        if root is None:
            super().replace_partitions(df)
            return
        if source and (source_root := filesystem.mounted_path(self.spark, source.path)):
            self._copy_partitions(df, source_root, root)
            return
        with_path_df = self._with_path(df)
        if counts_df is None:
            counts_df = with_path_df.groupBy(*self.partition_by).agg(
                F.count("*").alias("row_count")
            )
        sizes_df = counts_df.groupBy(self._path()).agg(
            F.sum("row_count").alias("count")
        )
        total_rows, max_rows = (
            value or 0 for value in sizes_df.agg(F.sum("count"), F.max("count")).first()
        )
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, total_rows // ROWS_PER_TASK
        )
        with _temp_dir(root) as staging_dir, CheckpointScope() as checkpoints:
            small_df, large_paths_df = with_path_df, sizes_df.select("path").limit(0)
            if max_rows > ROWS_PER_TASK:
                large_paths_df = checkpoints.write(
                    sizes_df.where(col("count") > ROWS_PER_TASK).select("path")
                )
                small_df = with_path_df.join(large_paths_df, "path", "left_anti")
            parts_df = checkpoints.write(
                self._write_parts(
                    small_df.repartition(num_tasks, "path"), root, staging_dir
                )
            )
            self._replace_with(
                parts_df, large_paths_df, with_path_df, root, checkpoints
            )

    def _copy_partitions(self, df: DataFrame, source_root: str, root: str) -> None:
        with _temp_dir(root) as staging_dir, CheckpointScope() as checkpoints:
            copy_fn = partial(
                _copy_files, source_root=source_root, root=root, work=staging_dir
            )
            parts_df = checkpoints.write(
                self._dealt_paths(df).mapInArrow(copy_fn, _PARTS_SCHEMA)
            )
            is_copied = col("part") != ""
            unstaged_df = parts_df.where(~is_copied).select("path")
            self._replace_with(
                parts_df.where(is_copied),
                unstaged_df,
                self._with_path(df),
                root,
                checkpoints,
            )

    def _replace_with(
        self,
        parts_df: DataFrame,
        unstaged_df: DataFrame,
        df: DataFrame,
        root: str,
        checkpoints: CheckpointScope,
    ) -> None:
        """Commit the staged files in ``parts_df``, and write the paths in ``unstaged_df`` from their rows in ``df``."""
        # A single file can be replaced atomically. A partition with several files needs a directory swap.
        swap_paths_df = unstaged_df.union(
            parts_df.where(col("stored_files") > 1).select("path")
        )
        if not swap_paths_df.isEmpty():
            super().replace_partitions(
                df.join(checkpoints.write(swap_paths_df), "path", "left_semi")
            )
        _commit_parts(parts_df.where(col("stored_files") <= 1), root, replace=True)

    def _dealt_paths(self, df: DataFrame) -> DataFrame:
        """Return the ``path`` of each table partition in ``df``, repartitioned across all cores."""
        paths_df = df.select(*self.partition_by).distinct().select(self._path())
        return paths_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        ).distinct()

    def _with_path(self, df: DataFrame) -> DataFrame:
        return self.conform(df).withColumn("path", self._path())

    def _path(self) -> Column:
        """Build a ``path`` column that identifies the partition. ``_folder`` finishes escaping it, once per file."""

        def build_segment(name: str) -> Column:
            value = coalesce(
                nullif(col(name).cast("string"), lit("")), lit(HIVE_DEFAULT_PARTITION)
            )
            escaped = F.replace(
                F.replace(value, lit("%"), lit("%25")), lit("/"), lit("%2F")
            )
            return concat(lit(f"{name}="), escaped)

        return concat_ws("/", *map(build_segment, self.partition_by)).alias("path")

    def _in_files(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name not in self.partition_by]
        )

    def _header(self) -> list[str]:
        return [self.headings.get(name, name) for name in self._in_files().names]

    def _write_parts(self, df: DataFrame, root: str, work: str) -> DataFrame:
        """Stage one ``part`` file per task and ``path`` under ``work``, and count each path's existing files."""
        record = to_csv(struct(*self._in_files().names), CSV_DIALECT | CSV_EXACT_TEXT)
        sorted_df = self._times_as_text(df).sortWithinPartitions("path", *self.sort_by)
        lines_df = sorted_df.select("path", concat(record, lit("\n")).alias("text"))
        write_fn = partial(
            _write_files,
            root=root,
            work=work,
            header=f"{','.join(self._header())}\n".encode(),
        )
        return lines_df.mapInArrow(write_fn, _PARTS_SCHEMA)


class SnapshotTable(KeyedCsvTable):
    """A keyed CSV table of unsplittable files, which executors also list and read each time a query is evaluated."""

    def read_snapshots(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on all partition columns. On a mounted file system, no other file is opened."""
        root = filesystem.mounted_path(self.spark, self.path)
        if root is None:
            return self.conform(
                self.read_near(keys_df).join(
                    keys_df, list(self.partition_by), "left_semi"
                )
            )
        for name in self.partition_by:
            # Null and the Hive default partition name map to the empty string's directory, whose rows match neither.
            keys_df = keys_df.where(col(name).cast("string") != HIVE_DEFAULT_PARTITION)
        files_df = self._dealt_paths(keys_df).mapInArrow(
            partial(_list_partitions, root=root), "path string"
        )
        return self._records(files_df, root)

    def _scan(self, buckets_by_partition: Mapping[str, str]) -> DataFrame:
        root = filesystem.mounted_path(self.spark, self.path)
        if root is None:
            return super()._scan(buckets_by_partition)
        days = [
            day
            for name in buckets_by_partition
            for day in filesystem.get_file_sizes(self.spark, self.folder(name))
        ]
        if not days:
            return self.empty()
        dirs_df = self.spark.range(len(days), numPartitions=len(days)).select(
            lit(days)[col("id")].alias("path")
        )
        files_df = dirs_df.mapInArrow(
            partial(_list_files, root=root, levels=self.partition_by[1:]), "path string"
        )
        return self._records(
            files_df.repartition(self.spark.sparkContext.defaultParallelism, "path"),
            root,
        )

    def _records(self, files_df: DataFrame, root: str) -> DataFrame:
        read_fn = partial(
            _read_files,
            root=root,
            header=self._header(),
            schema=to_arrow_schema(self._in_files()),
        )
        read_schema = self._in_files()
        for name in self.partition_by:
            read_schema.add(name, "string")
        return self._with_empty_texts(
            self.conform(files_df.mapInArrow(read_fn, read_schema))
        )


@contextmanager
def _temp_dir(root: str) -> Iterator[str]:
    """Create a hidden staging directory on the table's file system, and remove it on exit."""
    os.makedirs(root, exist_ok=True)
    with tempfile.TemporaryDirectory(
        prefix=".parts-", dir=root, ignore_cleanup_errors=True
    ) as staging_dir:
        # Copy the table's permissions, because executors may run as a different user.
        os.chmod(staging_dir, os.stat(root).st_mode)
        yield staging_dir


def _folder(root: str, path: str) -> str:
    segments = (segment.partition("=") for segment in path.split("/"))
    escape = partial(_PATH_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}")
    return "/".join([root, *(f"{name}={escape(value)}" for name, _, value in segments)])


def _list_data_files(directory: str) -> list[str]:
    try:
        names = os.listdir(directory)
    except FileNotFoundError:
        return []
    return [
        name
        for name in names
        if not name.startswith((".", "_")) and not name.endswith("._COPYING_")
    ]


def _to_record_batches(rows: Iterator[dict]) -> RecordBatches:
    while chunk := list(islice(rows, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _iter_paths(batches: RecordBatches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _generate_part_paths(work: str) -> Iterator[str]:
    # Each task attempt writes its own files, and only the successful attempt's files appear in the result.
    attempt_id = uuid.uuid4().hex
    os.mkdir(f"{work}/{attempt_id}")
    return (
        f"{work}/{attempt_id}/part-{index:05d}-{attempt_id}.csv" for index in count()
    )


def _write_files(
    batches: RecordBatches, root: str, work: str, header: bytes
) -> RecordBatches:
    def write_parts() -> Iterator[dict]:
        for part_path, (path, chunks) in zip(
            _generate_part_paths(work),
            groupby(concat_text_by_path(batches), lambda chunk: chunk[0]),
        ):
            with open(part_path, "wb") as file:
                file.write(header)
                file.writelines(content for _, content in chunks)
            yield {
                "path": path,
                "part": part_path,
                "stored_files": len(_list_data_files(_folder(root, path))),
            }

    return _to_record_batches(write_parts())


def _copy_files(
    batches: RecordBatches, source_root: str, root: str, work: str
) -> RecordBatches:
    """Like ``_write_files``, but copy each path's source file. ``part`` is empty unless there is exactly one."""

    def copy_part(part_path: str, path: str) -> dict:
        source_dir = _folder(source_root, path)
        names = _list_data_files(source_dir)
        copied_path = (
            shutil.copyfile(f"{source_dir}/{names[0]}", part_path)
            if len(names) == 1
            else ""
        )
        return {
            "path": path,
            "part": copied_path,
            "stored_files": len(_list_data_files(_folder(root, path))),
        }

    return _to_record_batches(
        map(copy_part, _generate_part_paths(work), _iter_paths(batches))
    )


def _commit_parts(parts_df: DataFrame, root: str, replace: bool) -> None:
    def commit_batches(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for path, part_path in zip(
                batch["path"].to_pylist(), batch["part"].to_pylist()
            ):
                _commit_part(_folder(root, path), part_path, replace)
        return iter(())

    parts_df.mapInArrow(commit_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


def _commit_part(partition_dir: str, part_path: str, replace: bool) -> None:
    """Move a staged file into a partition, optionally replacing its single existing file. This is idempotent."""
    target_path = f"{partition_dir}/{os.path.basename(part_path)}"
    if os.path.exists(target_path):
        return
    if replace and (existing_files := _list_data_files(partition_dir)):
        # Replace in place so there is always one complete file, then rename it because streams track files by name.
        existing_path = f"{partition_dir}/{existing_files[0]}"
        if os.path.exists(part_path):
            os.replace(part_path, existing_path)
        os.rename(existing_path, target_path)
    else:
        os.makedirs(partition_dir, exist_ok=True)
        os.rename(part_path, target_path)


def _list_files(
    batches: RecordBatches, root: str, levels: Sequence[str]
) -> RecordBatches:
    def walk(path: str, remaining_levels: Sequence[str]) -> Iterator[dict]:
        if not remaining_levels:
            yield from (
                {"path": f"{path}/{name}"}
                for name in _list_data_files(f"{root}/{path}")
            )
            return
        with os.scandir(f"{root}/{path}") as entries:
            for entry in entries:
                if entry.name.startswith(f"{remaining_levels[0]}="):
                    yield from walk(f"{path}/{entry.name}", remaining_levels[1:])

    return _to_record_batches(
        file
        for batch in batches
        for day in batch["path"].to_pylist()
        for file in walk(day, levels)
    )


def _list_partitions(batches: RecordBatches, root: str) -> RecordBatches:
    partition_dirs = (_folder(root, path) for path in _iter_paths(batches))
    files = (
        f"{directory}/{name}"
        for directory in partition_dirs
        for name in _list_data_files(directory)
    )
    return _to_record_batches({"path": file.removeprefix(f"{root}/")} for file in files)


def _read_files(
    batches: RecordBatches, root: str, header: list[str], schema: pa.Schema
) -> RecordBatches:
    """Read each file's records with the partition values in its path. Raise on a wrong header or malformed record."""
    parse_options = csv.ParseOptions(newlines_in_values=True)
    types = dict(zip(header, schema.types))
    convert_options = csv.ConvertOptions(
        column_types=types, null_values=[""], strings_can_be_null=True, check_utf8=False
    )

    header_line = f"{','.join(header)}\n".encode()
    sentinel = uuid.uuid4().hex
    sentinel_line = f"\n{sentinel}{',' * (len(header) - 1)}\n".encode()

    def parse_csv(content: bytes) -> pa.Table:
        read_options = csv.ReadOptions(use_threads=False, block_size=len(content) + 1)
        return csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, convert_options
        )

    def parse_file(path: str, content: bytes) -> pa.Table:
        try:
            table = parse_csv(content)
        except pa.ArrowInvalid as error:
            raise ValueError(f"{root}/{path} has a malformed record.") from error
        if table.schema.names != header:
            raise ValueError(
                f"{root}/{path} does not have the header {','.join(header)}."
            )
        return table

    def parse_individually(files: Mapping[str, bytes]) -> tuple[pa.Table, pa.Array]:
        """Parse each file separately, returning the records and the index of each record's source file."""
        tables = [parse_file(path, content) for path, content in files.items()]
        file_indices = pa.array(
            [index for index, table in enumerate(tables) for _ in range(len(table))],
            "int32",
        )
        return pa.concat_tables(tables), file_indices

    def try_parse_concatenated(
        files: Mapping[str, bytes],
    ) -> tuple[pa.Table, pa.Array] | None:
        """Like ``parse_individually``, but in a single parser call. Return None if the caller should fall back.

        Starting the parser costs more than reading a small file. A unique sentinel record marks the end of each
        file. An unclosed quote consumes the sentinel, so it is detected by the sentinel count.
        """
        if len(files) == 1 or not all(
            content.startswith(header_line) for content in files.values()
        ):
            return None
        try:
            table = parse_csv(
                header_line
                + b"".join(
                    text.removeprefix(header_line) + sentinel_line
                    for text in files.values()
                )
            )
        except pa.ArrowInvalid:
            return None
        is_sentinel = pc.equal(table[0], sentinel).fill_null(False).combine_chunks()
        if is_sentinel.true_count != len(files):
            return None
        is_record = pc.invert(is_sentinel)
        return table.filter(is_record), pc.cumulative_sum(
            is_sentinel.cast("int32")
        ).filter(is_record)

    def build_batches(files: Mapping[str, bytes]) -> list[pa.RecordBatch]:
        table, file_indices = try_parse_concatenated(files) or parse_individually(files)
        table = table.combine_chunks().rename_columns(schema.names)
        for segments in zip(*(path.split("/")[:-1] for path in files)):
            raw_values = (segment.partition("=")[2] for segment in segments)
            values = pa.array(
                [
                    None if raw == HIVE_DEFAULT_PARTITION else unquote(raw)
                    for raw in raw_values
                ],
                pa.string(),
            )
            table = table.append_column(
                segments[0].partition("=")[0], values.take(file_indices)
            )
        return table.to_batches()

    buffered_files, buffered_bytes = {}, 0
    for path in _iter_paths(batches):
        with open(f"{root}/{path}", "rb", buffering=0) as file:
            content = file.read()
        if buffered_files and (
            buffered_bytes + len(content) > _BYTES_PER_BATCH
            or len(buffered_files) >= _FILES_PER_BATCH
        ):
            yield from build_batches(buffered_files)
            buffered_files, buffered_bytes = {}, 0
        if content:
            buffered_files[path] = content
            buffered_bytes += len(content)
    if buffered_files:
        yield from build_batches(buffered_files)
