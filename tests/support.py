"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptide import schemas
from snaptide.queries.registry import discover_queries, render_sql
from snaptide.settings import LOCAL_ZONE

QUERIES = discover_queries()


def wall(text: str) -> datetime:
    return datetime.fromisoformat(text)


def instant(local_text: str) -> datetime:
    """Parse a timestamp in the market's local time zone and convert it to UTC."""
    return wall(local_text).replace(tzinfo=ZoneInfo(LOCAL_ZONE)).astimezone(UTC)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_datasets(
    output_dir: Path, datasets: Mapping[str, Iterable[Sequence]]
) -> Path:
    """Write every dataset to ``output_dir`` as Parquet. Any missing from ``datasets`` are written as empty tables."""
    for name, schema in schemas.DATASETS.items():
        pq.write_table(
            create_arrow_table(schema, datasets.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def to_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples of Python values, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each of ``values`` and return the results in input order."""
    input_df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            to_tuples(input_df.select("position", function(input_df.value)))
        )
    ]


@contextmanager
def stopped_at(target: object, method: str) -> Iterator[None]:
    """Inject a failure into ``target.method`` and assert that the enclosed job raises it."""
    with mock.patch.object(target, method, side_effect=OSError("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the data in ``files`` so that any job reading their rows fails.

    Parquet footers are left intact. On exit, assert that the files still exist and restore their contents.
    """
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        footer_size = (
            int.from_bytes(content[-8:-4], "little") + 8
            if path.suffix == ".parquet"
            else 0
        )
        path.write_bytes(
            b"?" * (len(content) - footer_size) + content[len(content) - footer_size :]
        )
    yield
    for path, content in original_contents.items():
        assert path.exists(), f"{path} was rewritten"
        path.write_bytes(content)


def run_in_parallel(check: Callable[[str], None], names: Iterable[str]) -> None:
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, names))


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.DATASETS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(data_dir: Path, name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(render_sql(name)).fetchall()


def assert_matches_sql(spark: SparkSession, data_dir: Path, name: str) -> None:
    result = QUERIES[name](spark, str(data_dir))
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(render_sql(name))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())


def assert_gives_no_rows(spark: SparkSession, data_dir: Path, name: str) -> None:
    assert QUERIES[name](spark, str(data_dir)).collect() == []


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_approx_quantiles(
    estimates: Sequence,
    values: Sequence,
    probabilities: Sequence[float],
    rank_error: float,
) -> None:
    sorted_values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_bound = sorted_values[
            max(math.floor((probability - rank_error) * count), 1) - 1
        ]
        upper_bound = sorted_values[
            min(math.ceil((probability + rank_error) * count) + 1, count) - 1
        ]
        assert lower_bound - 1e-15 <= estimate <= upper_bound + 1e-15


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        rounded_floats = [
            (math.isnan(value), 0 if math.isnan(value) else float(f"{value:.9g}"))
            for value in floats
        ]
        return non_floats, [value is None for value in row], rounded_floats

    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
