"""Document keys, and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, col, lit, xxhash64

from snaptide.operators.common.groups import null_safe_join

# The version is a hash of the text. It prevents offsets in one text from being applied to another with the same id.
DOC_KEY = ("doc_id", "version")

MAX_BROADCAST_ROWS = 1_000_000


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for every row."""
    return docs.select(*_doc_key_columns(), "text")


def select_keyed_text_with_id(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for rows with a non-null id."""
    return select_keyed_text(docs).filter(col("doc_id").isNotNull())


def join_findings(docs: DataFrame, findings: DataFrame, **columns: Column) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add ``columns``, which may reference the text and the findings.

    ``findings`` must have at most one row per ``DOC_KEY``, and its columns are null for unmatched documents.
    The columns of ``docs`` are aliased during the join to avoid name collisions.
    """
    return _join_on_doc_key(docs, findings, "left", columns)


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is in ``keys_df``."""
    return _join_on_doc_key(docs, keys_df, "left_semi", {})


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys_df``."""
    return _join_on_doc_key(docs, keys_df, "left_anti", {})


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return only the original columns. It can overwrite only ``doc_id`` and ``text``."""
    aliases = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` of at most ``max_rows`` rows, counting each array element as a row.

    A larger DataFrame is returned unchanged and falls back to a shuffle join.
    """
    array_sizes = (
        coalesce(array_size(name), lit(0))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    (size,) = df.agg(F.sum(sum(array_sizes, lit(1)))).first()
    return broadcast(df) if (size or 0) <= max_rows else df


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _join_on_doc_key(
    docs: DataFrame, findings: DataFrame, how: str, columns: dict[str, Column]
) -> DataFrame:
    alias_to_name = {f"given_{i}": name for i, name in enumerate(docs.columns)}
    keyed_df = docs.select(
        *_doc_key_columns(),
        "text",
        *(quoted_col(name).alias(alias) for alias, name in alias_to_name.items()),
    )
    output_columns = {
        name.lower() if name.lower() in columns else name: col(alias)
        for alias, name in alias_to_name.items()
    }
    output_columns |= columns
    joined_df = null_safe_join(keyed_df, findings, DOC_KEY, how)
    return joined_df.select(
        *(column.alias(f"out_{i}") for i, column in enumerate(output_columns.values()))
    ).toDF(*output_columns)
