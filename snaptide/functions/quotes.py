"""Parsing and validation for the prices and timestamps displayed on quote pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_to_timestamp,
    unix_micros,
    when,
)

from snaptide.functions.clock import from_micros
from snaptide.functions.parsing import decimal_number
from snaptide.functions.reuse import let

_SPACE = r"\p{IsWhite_Space}"
_DISPLAYED_TIME = (
    rf"(?i)\A[a-z]{{3}}{_SPACE}++\d\d?,{_SPACE}++"
    rf"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d{_SPACE}++[ap]m{_SPACE}*+\z"
)


def quote_price(text: Column) -> Column:
    """Parse a formatted price like ``31,402.15`` into a double."""
    without_commas = replace(text, lit(","))
    return let(
        regexp_extract(without_commas, rf"\A{_SPACE}*+([^{_SPACE}]*+){_SPACE}*+\z", 1),
        decimal_number,
    )


def quote_time(text: Column, year: Column) -> Column:
    """The wall-clock time in a text like ``Feb 7, 9:15:00 AM GMT+5:30 · EXCHANGE``.

    The page gives no year, so the caller supplies one. The offset is discarded.
    """

    def parse_timestamp(timestamp_text: Column) -> Column:
        # Parse as UTC so that the session time zone cannot shift the wall-clock time.
        normalized_text = concat(
            year.cast("string"), regexp_replace(timestamp_text, _SPACE, ""), lit(" Z")
        )
        utc_timestamp = try_to_timestamp(normalized_text, lit("yyyyMMMd,h:mm:ssa X"))
        return when(
            timestamp_text.rlike(_DISPLAYED_TIME),
            from_micros(unix_micros(utc_timestamp)),
        )

    return let(
        substring_index(substring_index(text, " · ", 1), " GMT", 1), parse_timestamp
    )


def is_stale(quoted_at: Column, poll_date: Column) -> Column:
    """Check whether a quote is dated before the poll date. Future-dated quotes are not stale."""
    return quoted_at.cast("date") < poll_date


def is_valid_tick(quoted_at: Column, price: Column) -> Column:
    """Check that a tick has a timestamp and a price. A zero price is treated as missing."""
    return quoted_at.isNotNull() & price.isNotNull() & (price != 0)
