"""Helpers to read a landing directory as a stream and apply each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptide import schemas
from snaptide.sources.folders import recursive_file_reader

_QUERY_ID_KEY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval of a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one it stops after processing
    all available input. A checkpoint must stay paired with the tables that its query wrote.
    """

    checkpoint: str
    interval: str | None = None


def read_landing_stream(
    spark: SparkSession, path: str, dataset: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of ``dataset``."""
    reader = recursive_file_reader(spark, stream=True).schema(schemas.DATASETS[dataset])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None], config: Progress
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its unique key. The last batch may be replayed on restart.

    Batch IDs restart at 0 for every new checkpoint, so the key also includes the checkpoint's query ID.
    """

    def process_with_key(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        if not query_id:
            raise RuntimeError("Spark did not tell which stream this batch belongs to.")
        process_batch(batch_df, f"{query_id}/{batch_id}")

    writer = stream.writeStream.foreachBatch(process_with_key).option(
        "checkpointLocation", config.checkpoint
    )
    if config.interval:
        return writer.trigger(processingTime=config.interval).start()
    return writer.trigger(availableNow=True).start()
