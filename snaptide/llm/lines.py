"""Deduplicate runs of lines across a corpus using a sliding window, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from snaptide.functions.reuse import let
from snaptide.llm import spans
from snaptide.llm.documents import (
    DOC_KEY,
    join_findings,
    broadcast_if_small,
    select_keyed_text_with_id,
    apply_preserving_columns,
)
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import materialize, materialized

WINDOW_LINES = 3

_BLANK_CHARS = " \t\r"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove from ``text`` every run of ``window`` lines that occurs earlier in the same or another document.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines do not
    count towards a window and are removed only when inside a duplicate one. Windows overlap and are all evaluated
    against the original input.

    Adds ``removed_lines``, the maximal removed runs as spans of line numbers. Null texts, texts shorter than the
    window and rows with a null id are unchanged. Rows with the same id and text tie for first occurrence and get
    the same result.
    """
    removed_spans = col("spans")

    def get_remaining_lines(lines: Column) -> Column:
        gaps = spans.gaps(removed_spans, size(lines))
        return flatten(
            transform(
                gaps, lambda gap: F.slice(lines, gap.start + 1, gap.end - gap.start)
            )
        )

    deduplicated_text = array_join(let(split("text", "\n"), get_remaining_lines), "\n")
    return join_findings(
        docs,
        broadcast_if_small(find_repeated_lines(docs, window)),
        text=when(removed_spans.isNull(), col("text")).otherwise(deduplicated_text),
        removed_lines=spans.spans_or_empty(removed_spans),
    )


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Apply ``remove_repeated_lines``, drop the documents it leaves blank, and return only the input columns."""
    has_text_left = (size("removed_lines") == 0) | (
        btrim("text", lit(f"{_BLANK_CHARS}\n")) != ""
    )
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df, window).filter(has_text_left)
    )


def find_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return the line ``spans`` that ``remove_repeated_lines`` would remove, for each affected document.

    Only digests and positions are shuffled. To handle skew, each window's first occurrence is found by partial
    aggregation and then joined back, which lets the join split very frequent windows.
    """
    position = struct(*DOC_KEY, "start")
    with materialized(
        select_keyed_text_with_id(docs).select(
            *DOC_KEY, inline(_hash_line_windows(col("text"), window))
        )
    ) as windows_df:
        stats_df = windows_df.groupBy("digest").agg(
            F.min(position).alias("first"), count("*").alias("count")
        )
        repeated_df = join_summary(
            windows_df, stats_df.filter(col("count") > 1), ["digest"]
        )
        duplicates_by_doc = repeated_df.filter(position > col("first")).groupBy(
            *DOC_KEY
        )
        spans_df = duplicates_by_doc.agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return materialize(spans_df.withColumn("spans", spans.merged(col("spans"))))


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return the line span and 128-bit ``digest`` of each sliding window of ``window_size`` non-blank lines."""

    def trim_and_number_line(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(_BLANK_CHARS)).alias("line"), line_number.alias("number")
        )

    def hash_window(lines: Column) -> Column:
        digest = unhex(substring(sha2(array_join(lines.line, "\n"), 256), 1, 32))
        return spans.span(lines[0].number, lines[window_size - 1].number + 1).withField(
            "digest", digest
        )

    def hash_sliding_windows(lines: Column) -> Column:
        window_starts = F.slice(
            lines.number, 1, greatest(size(lines) - (window_size - 1), lit(0))
        )
        return transform(
            window_starts,
            lambda _, i: let(F.slice(lines, i + 1, window_size), hash_window),
        )

    return let(
        F.filter(
            transform(split(text, "\n"), trim_and_number_line), lambda x: x.line != ""
        ),
        hash_sliding_windows,
    )
