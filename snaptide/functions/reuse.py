"""Helpers for reusing the result of an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from re-evaluating them.

    Predicate pushdown inlines projected expressions into the filter, which would parse a document
    once per reference. Spark does not inline the output of a generator.
    """
    new_columns_struct = struct(
        *(column.alias(name) for name, column in columns.items())
    )
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(new_columns_struct)))
