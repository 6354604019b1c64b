"""Tests for streaming jobs with late data, replayed batches and failures between sink writes."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaptide import schemas
from snaptide.plans.stores import MarketStore, OptionStore
from snaptide.sinks import partials
from snaptide.sinks.partials import PartialAggregateTable
from snaptide.streaming.chains import start_latest_quotes
from snaptide.streaming.quotes import (
    read_current_outages,
    start_outage_watch,
    start_tick_fanout,
)
from snaptide.streaming.runner import Progress, read_landing_stream
from snaptide.streaming.ticks import start_distinct_ticks, start_minute_bars
from tests.samples import make_quote_page
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    instant,
    stopped_at,
    unreadable,
    wall,
)


def write_stream_file(landing_dir, dataset, rows):
    landing_dir.mkdir(exist_ok=True)
    temp_file = landing_dir / ".unfinished"
    pq.write_table(create_arrow_table(schemas.DATASETS[dataset], rows), temp_file)
    temp_file.rename(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


@pytest.fixture
def counts(spark, tmp_path):
    def sum_by_partition(df):
        return df.groupBy("part").agg(F.sum("n").alias("n"))

    return PartialAggregateTable(
        spark, str(tmp_path / "table"), "part int, n bigint", "part", sum_by_partition
    )


def test_counts_are_correct_after_retrying_partially_written_batch(spark, counts):
    updates_df = create_df(spark, "n bigint, part int", [(1, 1), (1, 2)])
    counts.add(updates_df, "first")
    counts.add(updates_df.filter("part = 1"), "second")
    counts.add(updates_df, "second")
    assert_same_rows(counts.read(), [(1, 2), (2, 2)])


def test_compaction_preserves_counts_and_keeps_latest_batch_replayable(spark, counts):
    with mock.patch.object(partials, "MIN_WRITES_TO_COMPACT", 3):
        for batch_id in "abcc":
            counts.add(create_df(spark, "n bigint, part int", [(1, 1)]), batch_id)
    assert_same_rows(counts.parts.read(), [(1, 2, ""), (1, 1, "c")])


def test_compaction_preserves_rows_with_null_batch_id(spark, counts):
    counts.parts.append(
        create_df(spark, "n bigint, part int, batch string", [(5, 1, None)])
    )
    with mock.patch.object(partials, "MIN_WRITES_TO_COMPACT", 3):
        for batch_id in "ab":
            counts.add(create_df(spark, "n bigint, part int", [(1, 1)]), batch_id)
    assert_same_rows(counts.parts.read(), [(1, 6, ""), (1, 1, "b")])


def test_tick_deduplication_reads_only_minutes_in_batch(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    first_tick = ("A", wall("2025-02-07 10:00"), 5.0)
    second_tick = ("A", wall("2025-02-07 10:01"), 5.0)

    def run_batch(*rows):
        write_stream_file(landing_dir, "ticks", rows)
        ticks_df = read_landing_stream(spark, str(landing_dir), "ticks")
        start_distinct_ticks(
            ticks_df, store, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    run_batch(first_tick)
    with unreadable(tmp_path.glob("store/distinct_ticks/*/part-*")):
        run_batch(second_tick, second_tick)
    run_batch(first_tick, second_tick)
    assert_same_rows(
        store.distinct_ticks.read().drop("trade_date", "minute_no"),
        [first_tick, second_tick],
    )


def test_chain_batch_does_not_read_or_rewrite_existing_expiry_files(spark, tmp_path):
    store = OptionStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"

    def run_batch(time, csv_lines):
        chain_file = (
            "chains/A/13-Feb-2025/chain.csv",
            instant(f"2025-02-07 {time}"),
            f"strike,put_ltp\n{csv_lines}\n",
        )
        write_stream_file(landing_dir, "option_files", [chain_file])
        files_df = read_landing_stream(spark, str(landing_dir), "option_files")
        start_latest_quotes(
            files_df, store, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    run_batch("10:00", "100,1\n200,1")
    with unreadable(tmp_path.glob("store/latest_quotes/*/part-*")):
        run_batch("10:01", "100,2")
        run_batch("09:59", "200,3\n300,3")
    puts_df = store.latest_quotes.read().filter("side = 'put'")
    assert_same_rows(
        puts_df.select("strike", "last_price"),
        [(100.0, 2.0), (200.0, 1.0), (300.0, 3.0)],
    )


def test_minute_bars_count_first_batch_of_each_checkpoint_without_reading_existing_bars(
    spark, tmp_path
):
    store = MarketStore(spark, str(tmp_path / "store"))

    def run_stream(name, num_ticks):
        write_stream_file(
            tmp_path / name, "ticks", [("A", wall("2025-02-07 10:00"), 5.0)] * num_ticks
        )
        ticks_df = read_landing_stream(spark, str(tmp_path / name), "ticks")
        start_minute_bars(
            ticks_df, store, Progress(str(tmp_path / f"{name} progress"))
        ).awaitTermination()

    run_stream("one", 1)
    with unreadable(tmp_path.glob("store/minute_bars/*/*")):
        run_stream("other", 10)
    assert_same_rows(store.minute_bars.read().select("ticks"), [(11,)])


def test_fanout_batch_does_not_read_or_rewrite_existing_daily_files(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"

    def run_batch(poll_id):
        write_stream_file(
            landing_dir,
            "quote_pages",
            [(poll_id, "A", instant("2025-02-07 10:00"), 200, make_quote_page())],
        )
        pages_df = read_landing_stream(spark, str(landing_dir), "quote_pages")
        holidays_df = create_df(spark, schemas.HOLIDAYS, [])
        start_tick_fanout(
            pages_df, holidays_df, store, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    run_batch(1)
    with unreadable(tmp_path.glob("store/**/part-*")):
        run_batch(2)
    assert [
        table.read().count()
        for table in (store.daily_files, store.warehouse, store.archive)
    ] == [2, 2, 2]


def test_fanout_resumes_after_failure_between_sinks(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"

    def run_stream():
        pages_df = read_landing_stream(spark, str(landing_dir), "quote_pages")
        holidays_df = create_df(spark, schemas.HOLIDAYS, [])
        start_tick_fanout(
            pages_df, holidays_df, store, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    def get_row_counts():
        return [
            table.read().count()
            for table in (store.daily_files, store.warehouse, store.archive)
        ]

    polls = [
        (n, "A", instant("2025-02-07 10:00"), 200, make_quote_page(price))
        for n, price in enumerate("5505")
    ]
    write_stream_file(landing_dir, "quote_pages", polls[:3])
    with stopped_at(store.warehouse, "append"):
        run_stream()
    assert get_row_counts() == [3, 0, 0]
    with stopped_at(store.archive, "append"):
        run_stream()
    assert get_row_counts() == [3, 2, 0]
    write_stream_file(landing_dir, "quote_pages", polls[1:] + polls[3:])
    run_stream()
    assert get_row_counts() == [4, 3, 4]


def test_late_arriving_failure_merges_two_outages(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"

    def run_and_read_outages(*failures):
        write_stream_file(
            landing_dir,
            "quote_pages",
            [(0, "A", instant(time), status, None) for time, status in failures],
        )
        pages_df = read_landing_stream(spark, str(landing_dir), "quote_pages")
        start_outage_watch(
            pages_df, store, Progress(str(tmp_path / "progress"))
        ).awaitTermination()
        return read_current_outages(store).select(
            "failed_polls", "timeouts", "throttled"
        )

    assert_same_rows(
        run_and_read_outages(("2025-02-07 23:59", None), ("2025-02-08 00:02", 429)),
        [(1, 1, 0), (1, 0, 1)],
    )
    assert_same_rows(run_and_read_outages(("2025-02-08 00:01:59", 503)), [(3, 1, 1)])


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    future_tick = ("A", wall("2025-12-31 15:30"), 1.0)
    past_tick = ("A", wall("2025-01-02 09:15"), 2.0)
    write_stream_file(landing_dir, "ticks", [future_tick])
    ticks_df = read_landing_stream(spark, str(landing_dir), "ticks", files_per_batch=1)
    query = start_distinct_ticks(
        ticks_df, store, Progress(str(tmp_path / "progress"), "1 second")
    )
    try:
        query.processAllAvailable()
        write_stream_file(landing_dir, "ticks", [future_tick, past_tick])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.distinct_ticks.read().drop("trade_date", "minute_no"),
        [future_tick, past_tick],
    )
