"""Column functions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from snaptide.functions.reuse import let

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the interval [``start``, ``end``)."""
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted by start.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        run_starts = F.filter(
            sorted_spans,
            lambda x, i: coalesce(x.start > get(sorted_spans, i - 1).end, lit(True)),
        )
        run_ends = F.filter(
            sorted_spans,
            lambda x, i: coalesce(get(sorted_spans, i + 1).start > x.end, lit(True)),
        )
        return zip_with(run_starts.start, run_ends.end, span)

    return let(
        zip_with(sort_array(spans.start), sort_array(spans.end), span), merge_sorted
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of already merged spans within [0, ``length``). The first and last gaps may be empty."""
    return zip_with(
        concat(array(lit(0)), spans.end), concat(spans.start, array(length)), span
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by already merged spans."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + (x.end - x.start))
