"""Input datasets stored as Parquet, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from snaptide import schemas

# Maps each dataset that stores one whole document per row to its key column.
_DOCUMENT_KEYS = {
    "video_responses": "response_id",
    "snapshot_files": "file_path",
    "quote_pages": "poll_id",
    "redesign_pages": "poll_id",
    "option_files": "file_path",
    "thin_option_files": "file_path",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the dataset ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_dataset(spark, f"{data_dir}/{name}.parquet", name)


def read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the dataset ``name``.

    Documents compress so well that one small file can take minutes to parse. A document dataset is
    repartitioned if its scan would leave at least half the cores idle. Larger inputs are not shuffled.
    """
    df = spark.read.schema(schemas.DATASETS[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if name in _DOCUMENT_KEYS and df.rdd.getNumPartitions() * 2 <= num_cores:
        return df.repartition(num_cores, _DOCUMENT_KEYS[name])
    return df
