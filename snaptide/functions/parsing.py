"""Strict parsers for numbers, dates and durations in string columns.

Spark's casts also accept values such as ``NaN``, ``1d`` or ``2025-1``, so every parser validates the
format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    regexp_replace,
    rint,
    split,
    substring,
    substring_index,
    when,
)

from snaptide.functions.reuse import let

_DECIMAL = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"

_AMOUNT = r"(\d+(?:\.\d+)?)"
_DURATION = (
    rf"\AP(?!\z)(?:{_AMOUNT}W)?(?:{_AMOUNT}D)?"
    rf"(?:T(?!\z)(?:{_AMOUNT}H)?(?:{_AMOUNT}M)?(?:{_AMOUNT}S)?)?\z"
)
# Seconds in a week, a day, an hour, a minute and a second.
_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Check that a number is finite and positive, using two comparisons that support predicate pushdown."""
    return (number > 0) & (number < math.inf)


def decimal_number(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{_DECIMAL}\z") & is_finite(number), number)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign."""
    return _read(text, r"[+-]?\d+", "bigint")


def nearest_whole(number: Column) -> Column:
    """Round to the nearest 64-bit integer using half-even rounding."""
    return rint(number).try_cast("bigint")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a date like ``2025-01-06``, or return null if it is invalid."""
    return _read(text, _DATE, "date")


def wall_time(text: Column) -> Column:
    """Parse a wall-clock time like ``2025-01-06 09:15:00``, or return null if it is invalid."""
    return _read(text, f"{_DATE} {_TIME}", "timestamp_ntz")


def parse_utc_timestamp(text: Column) -> Column:
    """The UTC wall-clock time of a real instant written like ``2025-01-02T18:00:00Z``."""
    return _read(text, f"{_DATE}T{_TIME}Z", "timestamp_ntz")


def extract_iso_date(timestamp_text: Column) -> Column:
    """Extract the date part of an ISO-8601 timestamp, without any time zone conversion."""
    return parse_date(substring(timestamp_text, 1, len("yyyy-MM-dd")))


def file_date(file_name: Column) -> Column:
    """Parse the date between a file name's last underscore and the following dot."""
    return parse_date(substring_index(substring_index(file_name, "_", -1), ".", 1))


def duration_seconds(text: Column) -> Column:
    """Convert an ISO-8601 duration to seconds. Months and years have no fixed length, so they return null."""

    def sum_seconds(amounts: Column) -> Column:
        return sum(
            amounts[index].cast("double") * unit_seconds
            for index, unit_seconds in enumerate(_UNIT_SECONDS)
        )

    amounts = split(regexp_replace(text, _DURATION, "0$1 0$2 0$3 0$4 0$5"), " ")
    return when(text.rlike(_DURATION), let(amounts, sum_seconds))
