"""Scratch storage shared by all executors, and helpers to materialize intermediate results in it.

A result reused by several steps is written as Parquet under ``spark.checkpoint.dir``. It then
survives executor loss, and downstream steps get column pruning and accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from snaptide.filesystem import resolve_path, get_write_options
from snaptide.session import unless_set

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CHECKPOINT_SPARK_CONF = {
    # Even 1 MB of Parquet can be expensive to process, and a single file would be read by a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(create_local_temp_dir())
    return sc.getCheckpointDir()


def create_local_temp_dir() -> str:
    """Create a temporary directory for local mode that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="snaptide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root, grouped by application so old paths are easy to expire."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_root(spark)}/snaptide-{app_id}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the ``with`` block exits."""
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, path = resolve_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. The files are retained so the result can be read later."""
    return _parquet_round_trip(rows, new_scratch_path(rows.sparkSession, "result"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, then delete the files."""
    with scratch_folder(rows.sparkSession, "step") as scratch_dir:
        yield _parquet_round_trip(rows, scratch_dir)


class CheckpointScope(AbstractContextManager):
    """Context manager that tracks a computation's checkpoints and deletes any that remain on exit."""

    def __init__(self) -> None:
        self._copies: dict[DataFrame, ExitStack] = {}

    def write(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows``, then delete the earlier checkpoint ``replacing``, which ``rows`` may depend on."""
        cleanup_stack = ExitStack()
        checkpoint_df = cleanup_stack.enter_context(materialized(rows))
        self._copies[checkpoint_df] = cleanup_stack
        if replacing in self._copies:
            self._copies.pop(replacing).close()
        return checkpoint_df

    def __exit__(self, *_: object) -> None:
        while self._copies:
            self._copies.popitem()[1].close()


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    with unless_set(df.sparkSession, _CHECKPOINT_SPARK_CONF):
        df.write.options(**get_write_options()).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
