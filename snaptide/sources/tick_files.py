"""Parsers for the collectors' daily tick files, read as rows of ``symbol``, ``file_name`` and ``line``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, size, split, when

from snaptide.functions.parsing import decimal_number, wall_time
from snaptide.functions.reuse import compute_once

HEADER = "datetime,value"

_FILE_PREFIX = "tick_data_"
_FILE_SUFFIX = ".csv"


def daily_file_name(day: Column) -> Column:
    """Build the tick file name from a date column."""
    return concat(lit(_FILE_PREFIX), day.cast("string"), lit(_FILE_SUFFIX))


def file_name_for_date(day: date) -> str:
    """Return the tick file name for the given date."""
    return f"{_FILE_PREFIX}{day.isoformat()}{_FILE_SUFFIX}"


def weekday_file_names(start_date: date, end_date: date) -> list[str]:
    """Return the tick file names for all weekdays from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [file_name_for_date(day) for day in days if day.weekday() < 5]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``datetime`` and ``value``, and add the ``is_data`` and ``is_valid`` flags.

    Headers and empty lines are not data. An unparsable field is null, and both are null unless the
    line has exactly two fields. A line is valid if both are non-null.
    """
    fields = col("fields")
    has_two_fields = size(fields) == 2
    parsed_df = compute_once(
        lines.withColumn("fields", split("line", ",")),
        datetime=when(has_two_fields, wall_time(fields[0])),
        value=when(has_two_fields, decimal_number(fields[1])),
    )
    return parsed_df.drop("fields").withColumns(
        {
            "is_data": ~col("line").isin("", HEADER),
            "is_valid": col("datetime").isNotNull() & col("value").isNotNull(),
        }
    )


def parse_data_rows(lines: DataFrame) -> DataFrame:
    """Return all data lines as typed rows, including invalid ones, matching what the archive stores."""
    return (
        validate_lines(lines)
        .filter("is_data")
        .select("symbol", "file_name", "datetime", "value")
    )


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid timestamp and a finite value as typed rows."""
    return (
        validate_lines(lines)
        .filter("is_valid")
        .select("symbol", "file_name", "datetime", "value")
    )
