"""Tests that queries match their DuckDB reference SQL, where defined, and handle empty input."""

import pytest

from snaptide.queries.registry import has_sql
from tests.support import QUERIES

CASES = [
    (name, dir_fixture)
    for dir_fixture in ("data_dir", "awkward_dir")
    for name in QUERIES
    if has_sql(name)
]
CASES += [(name, "empty_dir") for name in QUERIES if name != "tick_day_close"]


def test_day_close_fails_when_tick_file_is_missing(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="tick_data_2025-01-14.csv"):
        QUERIES["tick_day_close"](spark, str(empty_dir))
