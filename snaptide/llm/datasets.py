"""Load corpus tables from a data directory and locate the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from snaptide.filesystem import resolve_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

_ROW_GROUP_BYTES = 128 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so it is not processed by just one task."""
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_system, path = resolve_path(spark, f"{data_dir}/documents.parquet")
    status = file_system.getFileStatus(path)
    return (
        docs.repartition(parallelism)
        if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES
        else docs
    )


def resolve_tokenizer_path(
    name: str = SENTENCEPIECE_MODEL, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
