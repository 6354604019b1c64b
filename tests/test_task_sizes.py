"""Tests for task sizing: larger inputs get more tasks, not larger ones, and small files share a task."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest

from snaptide import schemas
from snaptide.operators.catalog import cumulative
from snaptide.operators.catalog.daily import to_staging
from snaptide.operators.market import quality
from snaptide.plans.stores import CatalogStore
from snaptide.session import TASK_BYTES, TASK_ROWS, bounded_tasks
from snaptide.sources.snapshots import filter_dated_rows
from tests.support import assert_same_rows, create_df, wall

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
RUNS_SCHEMA = "channel_id string, run_date date"
SNAPSHOT_RECORD = ("A", "2025-01-01T00:00:00Z", 1.0, "[]", "1", 10, 1)


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def store(session, tmp_path):
    return CatalogStore(session, str(tmp_path / "store"), shards=1)


@contextmanager
def settings_at(session, target, method):
    """Patch ``target.method`` and yield a dict that captures the session's config at its most recent call."""
    captured_conf = {}
    original = getattr(target, method)

    def capture_conf(df):
        if df.sparkSession is session:
            captured_conf.update(session.conf.getAll)
        return original(df)

    with mock.patch.object(target, method, capture_conf):
        yield captured_conf


def test_bounded_tasks_scales_partitions_with_row_count_and_restores_config(session):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "64kb")
    original_conf = session.conf.getAll
    with bounded_tasks(session, 1000 * TASK_ROWS):
        active_values = [
            session.conf.get(key)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITION_NUM_KEY,
            )
        ]
    assert active_values == [str(TASK_BYTES), "64kb", "1000"]
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("crowded_rows", [1, 10])
def test_titles_are_aggregated_before_calendar_join_regardless_of_daily_row_count(
    session, capsys, crowded_rows
):
    views = [(MONDAY, 5), (MONDAY, 10), (TUESDAY, 20)]
    rows = [
        ("c", f"video_data_{day}.csv", *SNAPSHOT_RECORD[:5], view_count, 1)
        for day, view_count in views
    ]
    staging_df = to_staging(
        filter_dated_rows(create_df(session, schemas.SNAPSHOT_ROWS, rows))
    )
    with mock.patch.object(cumulative, "_CROWDED_ROWS", crowded_rows):
        cumulative_df = cumulative.build_cumulative(
            staging_df, create_df(session, RUNS_SCHEMA, [("c", MONDAY), ("c", TUESDAY)])
        )
    cumulative_df.explain()
    inner_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "Inner" in line
    ]
    assert inner_joins and not any("extraction_date" in line for line in inner_joins)
    history_df = cumulative.with_history_text(cumulative_df).select("history")
    assert_same_rows(
        history_df, [("2025-01-06:10:1",), ("2025-01-06:10:1|2025-01-07:20:1",)]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_replaced_histories_are_dropped_by_broadcast_join_only_within_size_limit(
    session, store, capsys, limit, join
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    runs = [(channel, day) for channel in ("c", "d", None) for day in (MONDAY, TUESDAY)]
    store.cumulative.append(
        create_df(
            session,
            schemas.CUMULATIVE,
            [(channel, *[None] * 9, day) for channel, day in runs],
        )
    )
    with mock.patch("snaptide.sinks.cumulative._MAX_BROADCAST_BYTES", limit):
        retained_df = store.cumulative.neighbours(
            create_df(session, RUNS_SCHEMA, [("c", MONDAY), ("d", TUESDAY)])
        )
    retained_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(
        retained_df.select("channel_id", "run_date"),
        [("c", TUESDAY), ("d", MONDAY), *runs[4:]],
    )


def test_frozen_runs_uses_bounded_tasks_and_counts_duplicate_ticks_as_a_run(session):
    timestamps = [wall(f"2025-01-06 10:0{minute}") for minute in range(6)]
    tick_specs = zip(timestamps, [1.0, 2.0, 3.0, 4.0, 3.0, 5.0], [1, 5, 3, 1, 3, 1])
    ticks = [
        ("A", timestamp, price)
        for timestamp, price, num_copies in tick_specs
        for _ in range(num_copies)
    ]
    with settings_at(session, quality, "materialize") as captured_conf:
        runs_df = quality.frozen_runs(create_df(session, schemas.TICKS, ticks))
    assert (
        int(captured_conf[MAX_PARTITION_BYTES_KEY])
        == int(captured_conf[ADVISORY_PARTITION_SIZE_KEY])
        == TASK_BYTES
    )
    assert_same_rows(runs_df, [("A", timestamps[1], 2.0, timestamps[1], 5, 1)])
