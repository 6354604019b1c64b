"""Parse polled quote pages into ticks. Validation is row by row, needs no shuffle, and runs in batch or streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, median, when

from snaptide.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    in_session,
    to_local_date,
    to_local_micros,
    local_time,
    is_within_schedule,
    to_micros,
)
from snaptide.functions.markup import div_text, div_class_pattern, skip_to_first_tag
from snaptide.functions.quotes import is_valid_tick, is_stale, quote_price, quote_time
from snaptide.functions.reuse import compute_once
from snaptide.operators.market.calendar import with_holiday_flag
from snaptide.settings import LOCAL_ZONE, Market, PageLayout

HTTP_OK = 200

# Maps each outcome of a poll made during market hours to the name of its count column.
_OPEN_MARKET_OUTCOMES = {
    "accepted": "accepted",
    "http_error": "http_errors",
    "element_missing": "element_missing",
    "parse_error": "parse_errors",
    "stale": "stale",
}


def extract_quotes(
    pages: DataFrame, layout: PageLayout = PageLayout(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Replace ``html`` with the extracted ``price_text`` and ``time_text`` and the parsed ``value`` and ``datetime``.

    The quote's year is taken from the poll timestamp.
    """
    html = col("html")
    price_pattern = div_class_pattern(layout.price_class, whole_attribute=True)
    time_pattern = div_class_pattern(layout.time_class, whole_attribute=False)
    extracted = compute_once(
        pages.withColumn("html", skip_to_first_tag(html, price_pattern, time_pattern)),
        price_text=div_text(html, price_pattern),
        time_text=div_text(html, time_pattern),
    )
    year = F.year(to_local_date(col("fetched_at"), zone))
    return compute_once(
        extracted.drop("html"),
        value=quote_price(col("price_text")),
        datetime=quote_time(col("time_text"), year),
    )


def validate_polls(
    pages: DataFrame,
    holidays: DataFrame,
    market: Market = Market(),
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Set each poll's ``outcome`` to its first rejection reason, or ``accepted`` if it passes all checks.

    Calendar checks use the poll time, not the quote time. Pages rejected by the calendar or HTTP status
    checks are not parsed, so their ``datetime`` and ``value`` are null.
    """
    polled_at = col("polled_at")
    precheck_failure = (
        when(~is_within_schedule(polled_at, market.poll_hours), "off_schedule")
        .when(col("is_holiday"), "holiday")
        .when(~in_session(polled_at, market), "outside_hours")
        .when(~col("status_code").eqNullSafe(HTTP_OK), "http_error")
    )
    parse_outcome = (
        when(col("price_text").isNull() | col("time_text").isNull(), "element_missing")
        .when(col("value").isNull() | col("datetime").isNull(), "parse_error")
        .when(is_stale(col("datetime"), col("poll_date")), "stale")
        .otherwise("accepted")
    )
    prechecked = (
        pages.withColumn("polled_at", local_time(col("fetched_at"), market.zone))
        .withColumn("poll_date", polled_at.cast("date"))
        .transform(with_holiday_flag, col("poll_date"), holidays)
        .withColumn("gate", precheck_failure)
        .withColumn("html", when(col("gate").isNull(), col("html")))
    )
    validated = extract_quotes(prechecked, layout, market.zone).withColumn(
        "outcome", coalesce("gate", parse_outcome)
    )
    return validated.select(
        "poll_id", "symbol", "fetched_at", "poll_date", "outcome", "datetime", "value"
    )


def accepted_ticks(polls: DataFrame) -> DataFrame:
    """Return one tick per accepted poll, with the poll date as ``trade_date``. Zero prices are included."""
    return polls.filter(col("outcome") == "accepted").select(
        "poll_id", "symbol", col("poll_date").alias("trade_date"), "datetime", "value"
    )


def loadable_ticks(polls: DataFrame) -> DataFrame:
    """Return the accepted ticks to load into tables, excluding zero prices."""
    return accepted_ticks(polls).filter(is_valid_tick(col("datetime"), col("value")))


def failed_loads(polls: DataFrame) -> DataFrame:
    """Return the scheduled polls that produced no loadable tick, with the reason in ``failure``."""
    outcome = col("outcome")
    failure = when(outcome != "accepted", outcome).when(
        ~is_valid_tick(col("datetime"), col("value")), "zero_value"
    )
    return (
        polls.filter(outcome != "off_schedule")
        .select("poll_id", "symbol", "poll_date", failure.alias("failure"))
        .filter(col("failure").isNotNull())
    )


def daily_poll_health(polls: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute market-hours poll counts by outcome and the delay of accepted quotes in seconds, per symbol and day.

    An accepted quote is less than a day old, so the exact median tracks at most 86,400 distinct values.
    """
    outcome, delay = col("outcome"), col("delay")
    age = floor_div(
        to_local_micros(col("fetched_at"), zone) - to_micros(col("datetime")),
        MICROS_PER_SECOND,
    )
    non_negative_delay = when(delay >= 0, delay)
    return (
        polls.filter(outcome.isin(*_OPEN_MARKET_OUTCOMES))
        .withColumn("delay", when(outcome == "accepted", age))
        .groupBy("symbol", "poll_date")
        .agg(
            count("*").alias("polls"),
            *(
                count_if(outcome == label).alias(count_col)
                for label, count_col in _OPEN_MARKET_OUTCOMES.items()
            ),
            (count(delay) / count("*")).alias("success_rate"),
            count_if(delay < 0).alias("future_quotes"),
            median(non_negative_delay).alias("median_delay"),
            F.max(non_negative_delay).alias("max_delay"),
        )
    )
