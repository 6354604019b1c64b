"""Parsers for downloaded option chains, read as whole files from ``chains/SYMBOL/EXPIRY/NAME``.

Column order varies between downloads, so each file is parsed using its own header. Parsing happens within
the file's row and needs no shuffle. Any additional input columns are passed through to the output rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snaptide.functions.clock import parse_expiry_folder
from snaptide.functions.delimited import get_cell, csv_cells, split_lines
from snaptide.functions.parsing import decimal_number, whole_number
from snaptide.functions.reuse import compute_once, let

SIDES = ("call", "put")

# Maps each measure quoted per side to its header suffix and cell parser.
_MEASURES = {
    "last_price": ("ltp", decimal_number),
    "open_interest": ("oi", whole_number),
    "volume": ("volume", whole_number),
}
_COLUMN_PARSERS = {
    f"{side}_{suffix}": parser
    for side in SIDES
    for suffix, parser in _MEASURES.values()
}


def parse_download_paths(files_df: DataFrame) -> DataFrame:
    """Return the files in download directories, with ``symbol``, ``expiry`` and ``is_chain`` parsed from the path.

    A chain file is a completed ``.csv`` download in a directory whose name is a valid date.
    """
    segments = split("file_path", "/")
    return (
        files_df.filter(col("file_path").rlike(r"\Achains/[^/]+/[^/]+/[^/]+\z"))
        .withColumns(
            {
                "symbol": get(segments, 1),
                "expiry": parse_expiry_folder(get(segments, 2)),
            }
        )
        .withColumn(
            "is_chain", col("file_path").endswith(".csv") & col("expiry").isNotNull()
        )
    )


def filter_chain_files(files_df: DataFrame) -> DataFrame:
    """Filter landed files to chain files, adding their ``symbol`` and ``expiry``."""
    return parse_download_paths(files_df).filter("is_chain").drop("is_chain")


def explode_chain_lines(chains_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with the raw line and header text. The header is line 1."""
    return _explode_data_lines(
        _with_lines(chains_df).withColumn("header", col("lines")[0])
    )


def explode_chain_cells(chains_df: DataFrame) -> DataFrame:
    """Return one row per data line and header column, with the cell's text or null."""
    lines_df = _explode_data_lines(
        _with_lines(chains_df).withColumn("headings", csv_cells(col("lines")[0]))
    )
    return (
        lines_df.withColumn("cells", csv_cells(col("line")))
        .select("*", posexplode_outer("headings").alias("position", "column_name"))
        .withColumns(
            {
                "column_no": col("position") + 1,
                "cell": get_cell(col("cells"), col("position")),
            }
        )
        .drop("headings", "line", "cells", "position")
    )


def filter_chains_with_strikes(chains_df: DataFrame) -> DataFrame:
    """Keep the chains that have at least one valid strike. Parsing stops at each file's first match."""

    def has_any_strike(lines: Column) -> Column:
        def has_strike_at(position: Column) -> Column:
            return exists(
                _skip_header(lines),
                lambda line: _parse_strike(csv_cells(line), position) > 0,
            )

        return let(_column_index(csv_cells(lines[0]), "strike"), has_strike_at)

    flagged_df = compute_once(
        chains_df, has_strike=let(split_lines(col("content")), has_any_strike)
    )
    return flagged_df.filter("has_strike").drop("has_strike")


def validate_chain_lines(chains_df: DataFrame) -> DataFrame:
    """Return one row per data line, with ``strike``, ``fault`` and the call and put measures by header name.

    ``fault`` is ``no_strike`` if the strike is missing or not positive, ``repeated_strike`` if it
    duplicates the strike of an earlier line in the file, and null otherwise.
    """
    lines = col("lines")
    positions = col("positions")
    strike = col("strike")

    def find_column_positions(header: Column) -> Column:
        return struct(
            *(
                _column_index(header, name).alias(name)
                for name in ("strike", *_COLUMN_PARSERS)
            )
        )

    reject_reason = when(strike.isNull() | (strike <= 0), "no_strike").when(
        col("is_repeat"), "repeated_strike"
    )
    return (
        _with_lines(chains_df)
        .withColumn("positions", let(csv_cells(lines[0]), find_column_positions))
        .select("*", inline(_sort_by_strike(_skip_header(lines), positions.strike)))
        .filter(col("line") != "")
        .withColumns(
            {
                name: _cell_without_commas(col("cells"), positions[name])
                for name in _COLUMN_PARSERS
            }
        )
        .withColumns(
            {name: parser(col(name)) for name, parser in _COLUMN_PARSERS.items()}
            | {"fault": reject_reason}
        )
        .drop("lines", "positions", "cells", "is_repeat")
    )


def parse_strike_rows(chains_df: DataFrame) -> DataFrame:
    """Return one row per file and strike, with the call and put measures in wide format."""
    return (
        validate_chain_lines(chains_df)
        .filter(col("fault").isNull())
        .drop("line_no", "line", "fault")
    )


def unpivot_sides(strikes_df: DataFrame) -> DataFrame:
    """Unpivot each strike row into call and put rows with ``last_price``, ``open_interest`` and ``volume``."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            *(
                col(f"{side}_{suffix}").alias(name)
                for name, (suffix, _) in _MEASURES.items()
            ),
        )
        for side in SIDES
    ]
    return strikes_df.select("*", inline(array(*side_structs))).drop(*_COLUMN_PARSERS)


def _with_lines(chains_df: DataFrame) -> DataFrame:
    return compute_once(chains_df, lines=split_lines(col("content"))).drop("content")


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    return (
        files_df.select("*", posexplode("lines").alias("position", "line"))
        .filter((col("position") > 0) & (col("line") != ""))
        .withColumn("line_no", col("position") + 1)
        .drop("lines", "position")
    )


def _skip_header(lines: Column) -> Column:
    return F.slice(lines, 2, size(lines))


def _column_index(header: Column, name: str) -> Column:
    return (array_position(header, name) - 1).cast("int")


def _cell_without_commas(cells: Column, position: Column) -> Column:
    return replace(get(cells, position), lit(","))


def _parse_strike(cells: Column, position: Column) -> Column:
    return let(_cell_without_commas(cells, position), decimal_number)


def _sort_by_strike(data_lines: Column, strike_position: Column) -> Column:
    """Sort a file's lines by strike and line number, flagging each line that duplicates the previous strike."""

    def parse_line(line: Column, index: Column) -> Column:
        return let(
            csv_cells(line),
            lambda cells: struct(
                _parse_strike(cells, strike_position).alias("strike"),
                (index + 2).alias("line_no"),
                line.alias("line"),
                cells.alias("cells"),
            ),
        )

    def flag_duplicates(sorted_lines: Column) -> Column:
        return transform(
            sorted_lines,
            lambda line, index: line.withField(
                "is_repeat", line.strike == get(sorted_lines, index - 1).strike
            ),
        )

    return let(sort_array(transform(data_lines, parse_line)), flag_duplicates)
