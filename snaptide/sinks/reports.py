"""Job reports on input data: rejected files, counts and model errors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from snaptide.filesystem import get_write_options

logger = logging.getLogger(__name__)


class Reports:
    """Named Parquet reports in one directory. Each run appends its rows with a ``reported_at`` timestamp."""

    def __init__(self, spark: SparkSession, reports_dir: str):
        self.spark = spark
        self.folder = reports_dir

    def add(self, name: str, df: DataFrame) -> None:
        """Append this run's rows to a report."""
        timestamped_df = df.withColumn("reported_at", current_timestamp())
        timestamped_df.write.mode("append").options(**get_write_options()).parquet(
            f"{self.folder}/{name}"
        )
        logger.info("Reported %s in %s", name, self.folder)

    def add_figures(self, name: str, metrics_df: DataFrame) -> None:
        """Append summary metrics to a report and log them. ``metrics_df`` must have a small, fixed row count."""
        self.add(name, metrics_df)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", name, [row.asDict() for row in metrics_df.collect()])

    def read(self, name: str) -> DataFrame:
        """Read a report's rows from all runs."""
        return self.spark.read.parquet(f"{self.folder}/{name}")
