"""CSV parsing for string columns, used when each file must be parsed against its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from snaptide.functions.parsing import null_if_empty

# Possessive quantifiers keep matching linear and prevent stack overflows on long input.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_CELL = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*)'


def split_lines(content: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records, keeping empty ones. Quoted line breaks do not end a record."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def csv_cells(record: Column) -> Column:
    """Split a CSV record into cells, unquoted but otherwise unchanged.

    An unterminated quote consumes the rest of the record and is preserved, so that a truncated
    number is not parsed as a smaller value.
    """

    def unquote(cell: Column) -> Column:
        unquoted = regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"', "$1")
        return when(
            cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(lit(","), record), lit(_CELL), 1)
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def get_cell(cells: Column, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or out of range."""
    return null_if_empty(get(cells, index))
