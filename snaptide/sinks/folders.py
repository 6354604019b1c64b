"""Restore a directory of raw files from a table of their contents."""

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame

from snaptide.filesystem import resolve_path


def write_files(
    df: DataFrame, output_dir: str, path_col: Column, text_col: Column
) -> None:
    """Write one file per ``path_col`` value under ``output_dir``, concatenating the ``text_col`` of its rows.

    Spark's writers generate their own file names, so executors write through Arrow's file system API instead.
    A retried task overwrites its files.
    """
    file_system, hadoop_path = resolve_path(df.sparkSession, output_dir)
    uri = urlsplit(file_system.makeQualified(hadoop_path).toUri().toASCIIString())
    root_uri = f"{'s3' if uri.scheme == 's3a' else uri.scheme}://{uri.netloc}{uri.path}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        for name, chunks in groupby(
            concat_text_by_path(batches), lambda chunk: chunk[0]
        ):
            if ".." in name.split("/"):
                raise ValueError(f"{name} would lie outside the folder.")
            arrow_fs.create_dir(f"{base_path}/{name}".rpartition("/")[0])
            with arrow_fs.open_output_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                for _, content in chunks:
                    stream.write(content)
        return iter(())

    sorted_df = (
        df.select(path_col.alias("path"), text_col.alias("text"))
        .repartition("path")
        .sortWithinPartitions("path")
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def concat_text_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the ``path`` and concatenated ``text`` of each run of consecutive rows with the same path in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        texts = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"].cast(pa.string())
        )
        yield from zip(
            runs.values.to_pylist(),
            (joined.as_buffer() for joined in pc.binary_join(texts, "")),
        )
