"""Recover quotes from pages whose layout has changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    lit,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from snaptide.functions.clock import MICROS_PER_HOUR, to_local_date
from snaptide.functions.markup import elements
from snaptide.functions.quotes import quote_price, quote_time
from snaptide.functions.reuse import compute_once, let
from snaptide.operators.common.timeline import as_of_join
from snaptide.operators.market.polls import HTTP_OK, extract_quotes
from snaptide.settings import LOCAL_ZONE, PageLayout
from snaptide.workspace import materialize

# Maximum relative difference between a confirmed price and the last one parsed from a known layout within the hour.
PRICE_TOLERANCE = 0.05

LAYOUT_COLUMNS = ["price_tag", "price_class", "time_tag", "time_class"]

# Container elements whose children are separate values, so their concatenated text is meaningless.
_LIST_TAGS = ("table", "thead", "tbody", "tfoot", "tr", "ul", "ol", "dl")


def recover_quotes(
    pages: DataFrame, layout: PageLayout = PageLayout(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row with a best-effort quote for each HTTP 200 page that is missing an expected element.

    Searches elements of any type, restricted to ``main`` if the page has one. The time is the first parseable
    timestamp. Pages contain several numbers, so the price is the one closest to the time element, preferring
    those within tolerance of the symbol's ``last_known_value``. ``status`` is ``confirmed`` if the price is
    within tolerance, ``unconfirmed`` if not, and ``no_quote`` if the price or time is missing, as on a consent
    form. ``LAYOUT_COLUMNS`` describe the innermost elements that contain the full price and time.
    """
    layout_changed = col("price_text").isNull() | col("time_text").isNull()
    ok_pages = pages.filter(col("status_code") == HTTP_OK).withColumn(
        "page", coalesce("html", lit(""))
    )
    polls = materialize(
        extract_quotes(ok_pages, layout, zone).select(
            "poll_id",
            "symbol",
            "fetched_at",
            unix_micros("fetched_at").alias("at"),
            "value",
            when(layout_changed, col("page")).alias("page"),
        )
    )
    known = polls.filter(col("page").isNull() & (col("value") > 0)).groupBy(
        "symbol", "at"
    )
    changed = polls.filter(col("page").isNotNull()).drop("value")
    recent = as_of_join(
        changed,
        known.agg(F.max("value").alias("last_known_value")),
        ["symbol"],
        "at",
        MICROS_PER_HOUR,
    )

    time, price = col("time"), col("price")
    status = (
        when(price.isNull(), "no_quote")
        .when(price.disagrees, "unconfirmed")
        .otherwise("confirmed")
    )
    return (
        changed.join(recent, ["symbol", "at"], "left")
        .transform(compute_once, blocks=let(elements(col("page")), _main_content))
        .transform(
            compute_once,
            time=_first_time_element(F.year(to_local_date(col("fetched_at"), zone))),
        )
        .transform(compute_once, price=when(time.isNotNull(), _best_price_candidate()))
        .select(
            "poll_id",
            "symbol",
            "fetched_at",
            status.alias("status"),
            price.tag.alias("price_tag"),
            price.css_class.alias("price_class"),
            time.tag.alias("time_tag"),
            time.css_class.alias("time_class"),
            price.value.alias("value"),
            time.datetime.alias("datetime"),
            "last_known_value",
        )
    )


def summarize_new_layouts(recovered: DataFrame) -> DataFrame:
    """Aggregate recovered quotes by layout: first and last seen times, and page, symbol and confirmation counts."""
    return (
        recovered.filter(col("status") != "no_quote")
        .groupBy(*LAYOUT_COLUMNS)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("pages"),
            count_distinct("symbol").alias("symbols"),
            count_if(col("status") == "confirmed").alias("confirmed_pages"),
        )
    )


def _main_content(blocks: Column) -> Column:
    def filter_to_main(main: Column) -> Column:
        return F.filter(
            blocks,
            lambda block: (main.isNull() | _contains(main, block))
            & ~block.tag.isin(*_LIST_TAGS),
        )

    return let(
        get(F.filter(blocks, lambda block: block.tag == "main"), 0), filter_to_main
    )


def _contains(outer: Column, inner: Column) -> Column:
    return (outer.first <= inner.first) & (inner.last <= outer.last)


def _innermost_element(blocks: Column, outer: Column, field: str) -> Column:
    """Return the innermost element in ``outer`` with the same ``field`` value.

    Wrapper elements parse to the same value as their content, so the last match is the innermost.
    """
    matches = F.filter(
        blocks, lambda block: _contains(outer, block) & (block[field] == outer[field])
    )
    return try_element_at(matches, lit(-1))


def _first_time_element(year: Column) -> Column:
    def parse_time(block: Column, position: Column) -> Column:
        text = regexp_replace(block.text, r"(?U)\A\s+", "")
        return block.withField("position", position).withField(
            "datetime", quote_time(text, year)
        )

    time_blocks = F.filter(
        transform("blocks", parse_time), lambda block: block.datetime.isNotNull()
    )
    return let(
        time_blocks,
        lambda candidates: _innermost_element(
            candidates, get(candidates, 0), "datetime"
        ),
    )


def _best_price_candidate() -> Column:
    def parse_price(block: Column, position: Column) -> Column:
        value = quote_price(regexp_replace(block.text, r"\p{Sc}", ""))
        return block.withField("offset", position - col("time.position")).withField(
            "value", value
        )

    def select_best(candidates: Column) -> Column:
        def is_fragment(candidate: Column) -> Column:
            return exists(
                candidates,
                lambda outer: _contains(outer, candidate)
                & (outer.value != candidate.value),
            )

        def sort_key(candidate: Column) -> Column:
            within_tolerance = (
                F.abs(candidate.value / col("last_known_value") - 1) <= PRICE_TOLERANCE
            )
            is_unconfirmed = ~coalesce(within_tolerance, lit(False))
            return struct(
                is_unconfirmed.alias("disagrees"),
                F.abs(candidate.offset),
                candidate.alias("number"),
            )

        complete_candidates = F.filter(
            candidates, lambda candidate: ~is_fragment(candidate)
        )
        return let(
            array_min(transform(complete_candidates, sort_key)),
            lambda best: _innermost_element(candidates, best.number, "value").withField(
                "disagrees", best.disagrees
            ),
        )

    return let(
        F.filter(
            transform("blocks", parse_price), lambda block: block.value.isNotNull()
        ),
        select_best,
    )
