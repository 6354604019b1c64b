"""Tests for the tick and option-chain jobs: idempotency, restarts and rejected records."""

from collections import Counter
from datetime import date

import pytest

from snaptide import schemas
from snaptide.plans.live_ticks import MissingTickError, ingest_ticks, load_warehouse
from snaptide.plans.option_chains import archive_chains, load_quotes
from snaptide.plans.stores import MarketStore, OptionStore
from snaptide.sinks.database import Database
from snaptide.sources.datasets import load
from tests.samples import make_quote_page
from tests.support import (
    QUERIES,
    assert_same_rows,
    create_df,
    instant,
    run_reference_sql,
    stopped_at,
    to_tuples,
    wall,
)

OPENING = wall("2025-02-07 09:15:00")
LATER = wall("2025-02-07 09:16:00")
FILE = "tick_data_2025-02-07.csv"


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, str(tmp_path))


@pytest.fixture
def no_holidays(spark):
    return create_df(spark, schemas.HOLIDAYS, [])


@pytest.fixture
def pages(spark):
    responses = [
        (200, make_quote_page("5")),
        (200, make_quote_page("5")),
        (200, make_quote_page("0.00")),
        (503, None),
    ]
    polls = [
        (poll_id, "A", instant("2025-02-07 10:00"), *response)
        for poll_id, response in enumerate(responses)
    ]
    return create_df(spark, schemas.QUOTE_PAGES, polls)


def lines(spark, *csv_lines):
    return create_df(
        spark,
        schemas.TICK_LINES,
        [("A", FILE, line) for line in ("datetime,value", *csv_lines)],
    )


@pytest.mark.parametrize("relational", [False, True], ids=["files", "database"])
def test_ingest_resumes_and_deduplicates_retries_but_keeps_repeated_quotes(
    spark, tmp_path, pages, no_holidays, relational
):
    store = MarketStore(
        spark, str(tmp_path), database=Database.embedded(spark) if relational else None
    )
    ingest_ticks(pages.filter("poll_id = 0"), no_holidays, store)
    for table in (store.daily_files, store.ticks):
        with stopped_at(table, "append"):
            ingest_ticks(pages, no_holidays, store)
    ingest_ticks(pages, no_holidays, store)

    assert_same_rows(
        store.daily_files.read(),
        [("A", FILE, OPENING, value) for value in (5.0, 5.0, 0.0)],
    )
    assert_same_rows(
        store.ticks.read().select("poll_id", "datetime", "value"),
        [(0, OPENING, 5.0), (1, OPENING, 5.0)],
    )
    rejected_df = store.polls.read().filter("outcome != 'accepted'")
    assert_same_rows(rejected_df.select("poll_id", "outcome"), [(3, "http_error")])


def test_strict_warehouse_load_fails_before_writing(store, pages, no_holidays):
    with pytest.raises(MissingTickError, match="zero_value"):
        load_warehouse(pages.filter("poll_id < 3"), no_holidays, store, strict=True)
    assert not store.warehouse.exists()

    load_warehouse(pages.filter("poll_id < 2"), no_holidays, store, strict=True)
    load_warehouse(pages, no_holidays, store)
    assert_same_rows(
        store.warehouse.read().select("poll_id", "index_value"), [(0, 5.0), (1, 5.0)]
    )
    assert_same_rows(
        store.failed_loads.read().select("poll_id", "failure"),
        [(2, "zero_value"), (3, "http_error")],
    )


def test_day_close_archives_and_loads_only_closed_days(spark, data_dir):
    closed_files = {"tick_data_2025-01-14.csv", "tick_data_2025-01-31.csv"}
    local_rows = [
        (*row[:2], *row[3:]) for row in run_reference_sql(data_dir, "_local_rows")
    ]
    local_counts = Counter(
        row
        for row in local_rows + run_reference_sql(data_dir, "csv_daily_append")
        if row[1] in closed_files
    )
    archive_counts = (
        Counter(to_tuples(load(spark, str(data_dir), "tick_archive"))) | local_counts
    )
    expected = [
        (*row, count, 0 if None in row else local_counts[row])
        for row, count in archive_counts.items()
    ]
    assert_same_rows(QUERIES["tick_day_close"](spark, str(data_dir)), expected)


def test_chain_jobs_are_idempotent_and_report_missing_expiries(spark, tmp_path):
    store = OptionStore(spark, str(tmp_path))
    content = 'call_oi,strike\r\n"12,500",100\r\n\r\n1,100.0\r\n-,Total\r\n'
    chain_file = "chains/A/13-Feb-2025/chain.csv", instant("2025-02-07 10:00"), content
    files_df = create_df(spark, schemas.WHOLE_FILES, [chain_file])
    for _ in range(2):
        archive_chains(files_df, store)
        load_quotes(files_df, store)

    assert_same_rows(store.archive.read().select("line_no"), [(2,), (4,), (5,)])
    assert_same_rows(
        store.quotes.read().select("side", "open_interest"),
        [("call", 12_500), ("put", None)],
    )
    assert_same_rows(
        store.quarantine.read().select("line_no", "fault"),
        [(4, "repeated_strike"), (5, "no_strike")],
    )
    missing_df = store.reports.read("missing_expiries").select("expiry").distinct()
    assert_same_rows(missing_df, [(date(2025, 2, 20),), (date(2025, 2, 27),)])
