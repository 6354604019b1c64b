"""Expected weekly expiries and their download coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    datediff,
    lit,
    posexplode,
)

from snaptide.functions.clock import (
    expiry_folder,
    to_local_date,
    local_time,
    is_within_schedule,
    upcoming_expiries,
)
from snaptide.settings import Market
from snaptide.sources.chains import filter_chain_files, parse_download_paths


def expected_expiries(symbol_dates: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the upcoming expiries for each distinct ``symbol`` and ``as_of_date``, numbered from 1."""
    expiry = col("expiry")
    return (
        symbol_dates.select("symbol", "as_of_date")
        .distinct()
        .select(
            "*",
            posexplode(upcoming_expiries(col("as_of_date"), market)).alias(
                "position", "expiry"
            ),
        )
        .select(
            "symbol",
            "as_of_date",
            (col("position") + 1).alias("expiry_no"),
            expiry,
            expiry_folder(expiry).alias("folder"),
            datediff(expiry, "as_of_date").alias("days_left"),
        )
    )


def download_coverage(files: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the cumulative chain file count per expected expiry, for each symbol and day with any download.

    ``found`` includes chains downloaded on earlier days; ``fresh_files`` counts only that day's chains.
    """
    downloads = parse_download_paths(files).withColumn(
        "as_of_date", to_local_date(col("modified_at"), market.zone)
    )
    chains = downloads.filter(col("is_chain") & (col("content") != ""))
    expected = expected_expiries(downloads, market).withColumn("is_due", lit(True))
    keys = ("symbol", "as_of_date", "expiry")
    cumulative_window = Window.partitionBy("symbol", "expiry").orderBy("as_of_date")
    csv_files = F.sum("fresh_files").over(cumulative_window)
    return (
        chains.select(*keys, "file_path")
        .unionByName(expected.select(*keys, "is_due"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("file_path").alias("fresh_files"),
            F.min("file_path").alias("first_file"),
            bool_or("is_due").alias("is_due"),
        )
        .withColumns(
            {
                "found": csv_files > 0,
                "csv_files": csv_files,
                "first_file": F.min("first_file").over(cumulative_window),
            }
        )
        .filter("is_due")
        .select(*keys, "found", "csv_files", "fresh_files", "first_file")
    )


def scheduled_chains(files: DataFrame, market: Market = Market()) -> DataFrame:
    """Return the chains downloaded on schedule for an expiry expected on that day, adding ``download_date``."""
    downloaded_at = local_time(col("modified_at"), market.zone)
    is_expected_expiry = array_contains(
        upcoming_expiries(col("download_date"), market), col("expiry")
    )
    return (
        filter_chain_files(files)
        .withColumn("download_date", downloaded_at.cast("date"))
        .filter(
            is_within_schedule(downloaded_at, market.download_hours)
            & is_expected_expiry
        )
    )
