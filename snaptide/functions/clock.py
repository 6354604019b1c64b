"""Wall-clock time arithmetic and market calendar expressions.

``date_trunc``, ``unix_timestamp`` and similar functions convert wall-clock times through the session
time zone, which shifts values that fall in a DST gap. These functions use epoch microseconds instead,
so their results do not depend on the session time zone.
"""

from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_add,
    date_format,
    expr,
    from_utc_timestamp,
    hour,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    try_to_date,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from snaptide.settings import CaptureWindow, Market

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = MICROS_PER_DAY // MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EXPIRY_FOLDER_FORMAT = "dd-MMM-yyyy"


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_micros(wall: Column) -> Column:
    """Convert a wall-clock time to epoch microseconds, without any time zone conversion."""
    return call_function("div", wall - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND"))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock time. Inverse of ``to_micros``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def to_local_micros(instant: Column, zone: str) -> Column:
    """Convert an instant to local time in ``zone``, expressed in microseconds as in ``to_micros``."""
    return unix_micros(from_utc_timestamp(instant, zone))


def local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    return from_micros(to_local_micros(instant, zone))


def to_local_date(instant: Column, zone: str) -> Column:
    """Convert an instant to the local date in ``zone``."""
    return local_time(instant, zone).cast("date")


def to_epoch_minute(wall: Column) -> Column:
    """Convert a wall-clock time to minutes since the epoch, rounding down."""
    return floor_div(to_micros(wall), MICROS_PER_MINUTE)


def minute_start(epoch_minute: Column) -> Column:
    """Return the wall-clock start time of a minute from ``to_epoch_minute``."""
    return from_micros(epoch_minute * MICROS_PER_MINUTE)


def micros_since_midnight(time_of_day: time) -> int:
    """Convert a time of day to microseconds since midnight."""
    return (
        time_of_day.hour * MICROS_PER_HOUR
        + time_of_day.minute * MICROS_PER_MINUTE
        + time_of_day.second * MICROS_PER_SECOND
        + time_of_day.microsecond
    )


def make_zoned_timestamp(day: Column, time_of_day: time, zone: str) -> Column:
    """Build an instant from a local date and time of day in ``zone``."""
    micros = unix_date(day).cast("bigint") * MICROS_PER_DAY + micros_since_midnight(
        time_of_day
    )
    return to_utc_timestamp(timestamp_micros(micros), zone)


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return weekday(day) < 5


def is_within_schedule(wall: Column, hour_range: tuple[int, int]) -> Column:
    """Check whether a time falls on a weekday and its hour is within ``hour_range``, inclusive."""
    return is_weekday(wall.cast("date")) & hour(wall).between(*hour_range)


def in_session(wall: Column, market: Market) -> Column:
    """Check whether a time is between market open and close, inclusive, regardless of the date."""
    open_micros = micros_since_midnight(market.opens)
    close_micros = micros_since_midnight(market.closes)
    return (
        pmod(to_micros(wall) - open_micros, lit(MICROS_PER_DAY))
        <= close_micros - open_micros
    )


def in_capture_window(instant: Column, window: CaptureWindow) -> Column:
    """Check whether a capture starting at ``instant`` is eligible for a snapshot. The window may span midnight."""
    open_micros = micros_since_midnight(window.opens)
    close_micros = micros_since_midnight(window.closes)
    return (
        pmod(to_local_micros(instant, window.zone) - open_micros, lit(MICROS_PER_DAY))
        < (close_micros - open_micros) % MICROS_PER_DAY
    )


def upcoming_expiries(day: Column, market: Market) -> Column:
    """Return an array of the next weekly expiry dates on or after ``day``, with no holiday adjustment."""
    days_to_next_expiry = pmod(int(market.expiry_weekday) - weekday(day), lit(7))
    return array(
        *(
            date_add(day, days_to_next_expiry + 7 * week)
            for week in range(market.expiries_ahead)
        )
    )


def expiry_folder(expiry: Column) -> Column:
    """Format an expiry date as its download folder name, such as ``06-Feb-2025``."""
    return date_format(expiry, _EXPIRY_FOLDER_FORMAT)


def parse_expiry_folder(folder_name: Column) -> Column:
    """Parse a name produced by ``expiry_folder`` into a date. Return null for any other name."""
    return when(
        folder_name.rlike(r"\A\d\d-[A-Z][a-z]{2}-(?!0000)\d{4}\z"),
        try_to_date(folder_name, _EXPIRY_FOLDER_FORMAT),
    )
