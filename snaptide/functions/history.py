"""Expressions for a title's history: an array of daily view and like counts, oldest first."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    struct,
    transform,
)

from snaptide import schemas


def make_history_entry(
    extraction_date: Column, view_count: Column, like_count: Column
) -> Column:
    """Build a struct with one day's view and like counts."""
    return struct(
        extraction_date.alias("extraction_date"),
        view_count.alias("view_count"),
        like_count.alias("like_count"),
    )


def make_tombstone_entry() -> Column:
    """Build the all-null tombstone that ends the history of a delisted title."""
    null_value = lit(None)
    return make_history_entry(
        null_value.cast("date"), null_value.cast("bigint"), null_value.cast("bigint")
    )


def append_entry(history: Column, entry: Column) -> Column:
    """Append an entry to a history array, treating a null history as empty."""
    return concat(coalesce(history, array().cast(schemas.HISTORY)), array(entry))


def format_history(history: Column) -> Column:
    """A history written like ``2025-01-06:10:1|2025-01-07:15:2``, with nulls left empty."""

    def format_entry(entry: Column) -> Column:
        fields = (entry.extraction_date, entry.view_count, entry.like_count)
        day, views, likes = (
            coalesce(field.cast("string"), lit("")) for field in fields
        )
        return concat(day, lit(":"), views, lit(":"), likes)

    return array_join(transform(history, format_entry), "|")
