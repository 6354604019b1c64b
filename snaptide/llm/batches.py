"""Run NumPy and Arrow code on batches sized by bytes rather than by row count."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snaptide.filesystem import resolve_path
from snaptide.llm.documents import quoted_col
from snaptide.workspace import new_scratch_path

BATCH_BYTES = 1 << 20

_ARCHIVE_NAME = "snaptide.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def add_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[[pa.LargeBinaryArray], Sequence],
    schema: str,
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``. ``batch_fn`` must return one value per text for each column.

    ``batch_fn`` receives the UTF-8 bytes of as many texts as fit in ``batch_bytes``, and always at least one text.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_columns = docs.drop(
        *result_schema.names, *([] if keep_text else ["text"])
    ).columns
    input_df = docs.select(
        *(
            quoted_col(name).alias(f"given_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
        coalesce(col("text").cast("binary"), lit(b"")).alias("utf8"),
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_by_size(
                pc.binary_length(batch["utf8"]).to_numpy(), batch_bytes
            ):
                chunk = batch.slice(start, stop - start)
                results = batch_fn(chunk["utf8"].cast(pa.large_binary()))
                for name, arrow_type, values in zip(
                    result_schema.names, arrow_types, results, strict=True
                ):
                    chunk = chunk.append_column(name, pa.array(values, arrow_type))
                yield chunk.drop_columns("utf8")

    distribute_package(docs.sparkSession)
    return input_df.mapInArrow(
        process_batches, StructType([*input_df.schema[:-1], *result_schema])
    ).toDF(*passthrough_columns, *result_schema.names)


def chunk_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``limit``. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size in ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null binary values, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: Sequence
) -> pa.ListArray:
    """Build ``num_lists`` lists of structs, where ``parent_indices`` gives the list that each struct belongs to."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(
        offsets, structs.take(np.argsort(parent_indices, kind="stable"))
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they can import it without installing it."""
    with _DISTRIBUTION_LOCK:
        if not any(
            name.endswith(f"/{_ARCHIVE_NAME}") for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    file_system, path = resolve_path(spark, archive_path)
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return archive_path
