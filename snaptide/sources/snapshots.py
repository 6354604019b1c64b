"""Parsers for daily snapshot CSVs, which hold one record per video and carry the date only in the file name."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    get,
    lit,
    regexp_extract,
    size,
    split,
    when,
)

from snaptide.functions.delimited import get_cell, csv_cells, split_csv_records
from snaptide.functions.parsing import (
    parse_date,
    decimal_number,
    file_date,
    whole_number,
)
from snaptide.functions.reuse import compute_once
from snaptide.sources.folders import parse_partition_values

# Maps each snapshot column name to its CSV header, in file order.
CSV_HEADERS = {
    "title": "Title",
    "publish_date": "Publish Date",
    "duration": "Duration",
    "tags": "Tags",
    "category": "Category",
    "view_counts": "View Counts",
    "like_counts": "Like Counts",
}

_NUMERIC_PARSERS = {
    "duration": decimal_number,
    "view_counts": whole_number,
    "like_counts": whole_number,
}


def with_extraction_date(df: DataFrame) -> DataFrame:
    """Add ``extraction_date``, parsed from ``file_name``. It is null if the name has no valid date."""
    return compute_once(df, extraction_date=file_date(col("file_name")))


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep snapshot rows whose file name contains a valid date, and add that date as ``extraction_date``."""
    return with_extraction_date(df).filter(col("extraction_date").isNotNull())


def filter_rows_by_date(df: DataFrame, day: date) -> DataFrame:
    """Apply ``filter_dated_rows`` for one day, filtering on the file name first to allow predicate pushdown."""
    return filter_dated_rows(
        df.filter(col("file_name").contains(day.isoformat()))
    ).filter(col("extraction_date") == day)


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Derive ``channel_id``, ``extraction_date`` and ``is_nightly`` from each file path.

    Delivered files are located at ``snapshots/CHANNEL/NAME``. Nightly files are part files that the ingest
    job wrote to a date and channel partition. Any other path gets a null ``channel_id``.
    """
    path = regexp_extract("file_path", r"(?s)\Asnapshots/(.*)", 1)
    partition_values = parse_partition_values(path, "extraction_date", "channel_id")
    segments = split(path, "/")
    is_delivered = path.rlike(r"\A[^/]+/[^/]+\z")
    day = when(is_delivered, file_date(get(segments, 1))).otherwise(
        parse_date(partition_values["extraction_date"])
    )
    channel_id = when(is_delivered, get(segments, 0)).otherwise(
        partition_values["channel_id"]
    )
    return files.withColumns(
        {"channel_id": channel_id, "extraction_date": day, "is_nightly": ~is_delivered}
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Split each file that belongs to a channel into ``records``, and report any validation error in ``fault``.

    ``fault`` is ``no_records``, ``wrong_header``, ``undated`` or null. A file with the wrong header
    has no records; an undated file keeps its records.
    """
    return (
        validate_all_files(files)
        .filter(col("channel_id").isNotNull())
        .drop("is_nightly")
    )


def validate_all_files(files: DataFrame) -> DataFrame:
    """Like ``validate_files``, but keep ``is_nightly`` and include files in other folders as ``misplaced``."""
    parsed_paths_df = parse_file_paths(files)
    raw_records = col("written")
    has_header = csv_cells(raw_records[0]) == lit(list(CSV_HEADERS.values()))
    records = when(
        has_header, array_remove(F.slice(raw_records, 2, size(raw_records)), "")
    ).otherwise(array())
    error_code = (
        when(col("channel_id").isNull(), "misplaced")
        .when(~has_header & (col("content") != ""), "wrong_header")
        .when(size("records") == 0, "no_records")
        .when(col("extraction_date").isNull(), "undated")
    )
    return (
        compute_once(parsed_paths_df, written=split_csv_records(col("content")))
        .withColumn("records", records)
        .select(
            "file_path",
            "channel_id",
            "extraction_date",
            "is_nightly",
            "records",
            error_code.alias("fault"),
        )
    )


def parse_file_records(validated_files: DataFrame) -> DataFrame:
    """Parse validated files into one typed row per record. Empty fields and unparsable numbers become null."""

    def parse_field(position: int, name: str) -> Column:
        text = get_cell(col("cells"), position)
        return (
            _NUMERIC_PARSERS[name](text) if name in _NUMERIC_PARSERS else text
        ).alias(name)

    metadata_cols = ("file_path", "channel_id", "extraction_date")
    return (
        validated_files.select(*metadata_cols, explode("records").alias("record"))
        .select(*metadata_cols, csv_cells(col("record")).alias("cells"))
        .select(
            *metadata_cols,
            *(parse_field(position, name) for position, name in enumerate(CSV_HEADERS))
        )
    )
