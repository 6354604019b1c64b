"""Tests for table sinks: round trips, overwrite scope and recovery from failed writes."""

import math
from datetime import date
from random import Random
from unittest import mock

import pytest

from snaptide import schemas
from snaptide.plans.stores import DATED_TICKS_SCHEMA, CatalogStore, MarketStore
from snaptide.sinks import files
from snaptide.sinks.database import Database, DatabaseTable
from snaptide.sinks.files import ParquetTable
from tests.support import assert_same_rows, create_df, stopped_at, wall

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
SCHEMA = "key string, amount int, day date"
EXISTING_ROWS = [("a", 1, MONDAY), ("b", 2, MONDAY), ("a", 3, TUESDAY)]
TICKS = [("A", wall("2025-01-06 09:15:00.25"), 1.5, MONDAY)] * 2 + [
    ("a' --", wall("2025-01-07 00:00"), 0.0, TUESDAY)
]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    assert table.read().collect() == []
    table.append(create_df(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.fixture
def database_table(spark):
    return DatabaseTable(
        spark, Database.embedded(spark), "ticks", DATED_TICKS_SCHEMA, "trade_date"
    )


def test_replace_slices_preserves_other_keys_and_does_not_rewrite_other_partitions(
    spark, table, tmp_path
):
    tuesday_files = set(tmp_path.glob(f"table/day={TUESDAY}/*"))
    df = create_df(spark, SCHEMA, [("a", 9, MONDAY)])
    table.replace_slices(df, df.select("key", "day"))
    assert_same_rows(table.read(), [("a", 9, MONDAY), *EXISTING_ROWS[1:]])
    assert (
        tuesday_files and set(tmp_path.glob(f"table/day={TUESDAY}/*")) == tuesday_files
    )


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    failing_df = table.read().selectExpr(
        "key", "if(key = 'b', raise_error('bad row'), 0) AS amount", "day"
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace_partitions(failing_df)
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_retry_does_not_commit_orphaned_files_from_killed_append(
    spark, table, tmp_path
):
    df = create_df(spark, SCHEMA, [("c", 4, MONDAY)])
    orphaned_task_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_202501060000_0001_m_000000"
    )
    df.write.partitionBy("day").parquet(str(orphaned_task_dir))
    table.append_new(df, ["key"])
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("c", 4, MONDAY)])


def test_replace_all_clears_stale_partitions_but_keeps_unrelated_files(
    spark, table, tmp_path
):
    unrelated_file = tmp_path / "table" / "_note.txt"
    unrelated_file.write_text("mine")
    table.replace_all(create_df(spark, SCHEMA, EXISTING_ROWS[:1]))
    assert_same_rows(table.read(), EXISTING_ROWS[:1])
    assert unrelated_file.exists()


@pytest.mark.parametrize("listed_partitions", [0, 10])
def test_append_new_is_idempotent_and_resolves_columns_by_name(
    spark, table, listed_partitions
):
    df = create_df(
        spark, "day date, amount int, key string", [(MONDAY, 9, "a"), (MONDAY, 4, "c")]
    )
    with mock.patch.object(files, "MAX_LISTED_PARTITIONS", listed_partitions):
        table.append_new(df, ["key", "day"])
        table.append_new(df, ["key", "day"])
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("c", 4, MONDAY)])


def test_snapshot_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "'",
        "雲",
        "🎙",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "NA",
        "null",
        '""',
        "x" * 100_000,
        *("".join(rng.choices(fragments, k=k % 6 + 1)) for k in range(3000)),
    ]
    rows = [("c", MONDAY, text, None, 0.1, text, None, 2**62, -1) for text in texts]
    rows += [
        ("c", MONDAY, None, None, duration, *[None] * 4)
        for duration in (None, math.nan, -math.inf, 1e-300)
    ]
    snapshots = CatalogStore(spark, str(tmp_path)).snapshots
    schema = f"channel_id string, extraction_date date, {schemas.SNAPSHOT_RECORD}"
    snapshots.replace_partitions(create_df(spark, schema, rows))

    assert_same_rows(snapshots.read(), rows)
    (part_file,) = tmp_path.glob(f"snapshots/extraction_date={MONDAY}/channel_id=c/*")
    assert part_file.read_bytes().startswith(
        b"Title,Publish Date,Duration,Tags,Category,View Counts,Like Counts\n"
    )


def test_archive_writes_time_sorted_csv_and_fails_to_read_corrupt_file(spark, tmp_path):
    archive = MarketStore(spark, str(tmp_path)).archive
    ticks = [
        ("A", "f.csv", wall(f"2025-02-03 {time}"), 1.5) for time in ("09:16", "09:15")
    ]
    archive.append(create_df(spark, schemas.TICK_FILE_ROWS, ticks))
    (part_file,) = tmp_path.glob("archive/file_name=f.csv/symbol=A/*")
    assert (
        part_file.read_text()
        == "datetime,value\n2025-02-03 09:15:00,1.5\n2025-02-03 09:16:00,1.5\n"
    )

    # Deliberately corrupted for the test.
    part_file.write_text("datetime,value\njunk,1.5\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        archive.read().collect()


def test_database_preserves_duplicates_and_reads_by_date(spark, database_table):
    assert database_table.read().collect() == []
    database_table.append_missing(create_df(spark, DATED_TICKS_SCHEMA, TICKS[:1]))
    database_table.append_missing(create_df(spark, DATED_TICKS_SCHEMA, TICKS))
    assert_same_rows(database_table.read(), TICKS)
    assert_same_rows(database_table.read_days([TUESDAY]), TICKS[2:])


def test_database_load_is_retried_after_duplicate_task_commit(spark, database_table):
    original_insert = database_table._insert
    calls = []

    def insert_duplicates_on_first_call(df):
        calls.append(df)
        original_insert(df.union(df) if len(calls) == 1 else df)

    with mock.patch.object(database_table, "_insert", insert_duplicates_on_first_call):
        database_table.append(create_df(spark, DATED_TICKS_SCHEMA, TICKS))
    assert_same_rows(database_table.read(), TICKS)


def test_interrupted_database_load_is_rolled_back(spark, database_table):
    database_table.append(create_df(spark, DATED_TICKS_SCHEMA, TICKS))
    with stopped_at(database_table, "_count_where"):
        database_table.append(create_df(spark, DATED_TICKS_SCHEMA, TICKS))
    assert_same_rows(database_table.read(), TICKS)
