"""End-to-end tests for the CLI commands against the local filesystem."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from snaptide import schemas
from snaptide.cli import main
from snaptide.operators.catalog.cumulative import with_history_text
from snaptide.plans.stores import CatalogStore, MarketStore, OptionStore
from tests.samples import make_quote_page, make_snapshot_csv
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    instant,
    run_reference_sql,
    wall,
)


@pytest.fixture
def landing(spark, tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def run(*args):
    main([str(arg) for arg in args])


def put(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def test_snapshot_folders_are_backfilled_repaired_and_relabelled(
    spark, landing, root, tmp_path
):
    title = ' Studio Talk, "live"\nin café \\'
    for folder, day, line_ending in (
        (landing, 6, "\r\n"),
        (landing, 8, "\n"),
        (tmp_path / "late", 7, "\r\n"),
    ):
        content = make_snapshot_csv(
            [(title, "2025-01-02T18:00:00Z", 7384.0, "['a']", 22, day, "n/a")],
            line_ending,
        )
        put(folder / f"snapshots/c+1/video_data_2025-01-0{day}.csv", content)
    put(landing / "snapshots/c+1/old/video_data_2025-01-05.csv", content)

    run("catalog-backfill", "--landing", landing, "--store", root)
    run("catalog-repair", "--landing", tmp_path / "late", "--store", root)
    run("catalog-merge", "--store", root, "--run-date", "2025-01-08")
    run("catalog-relabel", "--store", root)
    latest_df = with_history_text(
        CatalogStore(spark, root).cumulative.read_partitions([date(2025, 1, 8)])
    )
    expected = [("c+1", title, "2025-01-06:6:|2025-01-07:7:|2025-01-08:8:")]
    assert_same_rows(latest_df.select("channel_id", "title", "history"), expected)


def test_nightly_commands(spark, awkward_dir, root, tmp_path):
    video_args = ("--videos", awkward_dir / "video_responses.parquet", "--store", root)
    channel_args = ("--channels", awkward_dir / "channel_responses.parquet")
    playlist_args = ("--playlists", awkward_dir / "playlist_pages.parquet")
    run(
        "catalog-daily",
        *channel_args,
        *playlist_args,
        *video_args,
        "--published",
        tmp_path / "bucket",
    )
    run("video-upsert", *video_args)

    store = CatalogStore(spark, root, str(tmp_path / "bucket"))
    assert_same_rows(
        store.published.read(), run_reference_sql(awkward_dir, "snapshot_publish")
    )
    assert store.videos.read().count() == len(
        run_reference_sql(awkward_dir, "video_upsert_by_id")
    )

    replayed_store = CatalogStore(spark, str(tmp_path / "replayed"))
    run("catalog-backfill", "--landing", root, "--store", replayed_store.root)
    assert not store.cumulative.read().isEmpty()
    assert_same_rows(replayed_store.cumulative.read(), store.cumulative.read())

    single_day_store = CatalogStore(spark, str(tmp_path / "one day"))
    run(
        "catalog-daily",
        *channel_args,
        *playlist_args,
        *video_args[:2],
        "--store",
        single_day_store.root,
        "--date",
        "2025-02-02",
    )
    assert_same_rows(
        single_day_store.staging.read(),
        store.staging.read_partitions([date(2025, 2, 2)]),
    )


@pytest.mark.parametrize(
    "command",
    [["catalog-backfill"], ["stream", "--job", "snapshots"]],
    ids=["batch", "stream"],
)
def test_loads_one_snapshot_per_day_and_reports_rejected_files(
    spark, landing, root, command
):
    rejection_reasons = {
        "c/video_data_2025-01-06.csv": "superseded",
        "c/video_data_2025-01-06.csv.bak": None,
        "c/video_data_2025-01-07.csv": "superseded",
        "extraction_date=2025-01-07/channel_id=c/part-0.csv": None,
        "extraction_date=2025-01-07/channel_id=c/part-1.csv": None,
        "c/video_data_latest.csv": "undated",
        "c/old/video_data_2025-01-05.csv": "misplaced",
    }
    for path in rejection_reasons:
        put(landing / "snapshots" / path, make_snapshot_csv([(f"Chat: {path}",)]))
    put(landing / "snapshots/c/notes_2025-01-07.txt", "Sent again.")
    put(landing / "snapshots/c/video_data_2025-01-08.csv", "")
    rejection_reasons |= {
        "c/notes_2025-01-07.txt": "wrong_header",
        "c/video_data_2025-01-08.csv": "no_records",
    }
    rules_path = put(
        landing / "rules.json", '{"guests": [{"prefix": "Chat", "separator": ":"}]}'
    )
    run(*command, "--landing", landing, "--store", root, "--rules", rules_path)

    store = CatalogStore(spark, root)
    guests_df = store.cumulative.read().select("guest_name").distinct()
    assert_same_rows(
        guests_df, [(path,) for path, reason in rejection_reasons.items() if not reason]
    )
    rejected_df = store.reports.read("rejected_files").drop("reported_at")
    assert_same_rows(
        rejected_df,
        [
            (f"snapshots/{path}", reason)
            for path, reason in rejection_reasons.items()
            if reason
        ],
    )


def test_tick_folders_are_loaded_and_archived(spark, landing, root):
    put(
        landing / "ticks/A/tick_data_2025-02-03.csv",
        "datetime,value\r\n2025-02-03 09:15:00,5\r\n",
    )
    put(
        landing / "ticks/A/tick_data_2025-02-03 (1).csv",
        "datetime,value\n2025-02-03 09:16:00,6\n",
    )
    path_args = ("--landing", landing, "--store", root)
    run(
        "tick-backfill", *path_args, "--files", "tick_data_2025-02-03.csv", "absent.csv"
    )
    run("tick-archive", *path_args)
    run("tick-upsert", *path_args)
    run("tick-cleanup", "--ticks", f"{root}/ticks", "--store", root)

    store = MarketStore(spark, root)
    assert_same_rows(
        store.clean_ticks.read().select("datetime", "value"),
        [(wall("2025-02-03 09:15"), 5.0)],
    )
    assert (
        store.archive.read()
        .filter("file_name = 'tick_data_2025-02-03 (1).csv'")
        .count()
        == 1
    )
    assert store.keyed_ticks.read().count() == 2


def test_quote_pages_are_loaded_in_batch_and_streaming_modes(spark, landing, root):
    pages_path = put(landing / "quote_pages/first.parquet", "")
    polls = [
        (n, "A", instant(f"2025-02-07 {time}"), 200, make_quote_page())
        for n, time in enumerate(["10:00", "17:00"])
    ]
    pq.write_table(create_arrow_table(schemas.QUOTE_PAGES, polls), pages_path)
    store = MarketStore(spark, root)

    run("stream", "--job", "ticks", "--landing", landing, "--store", root)
    assert store.ticks.read().count() == 1
    run("tick-ingest", "--pages", pages_path, "--store", root)
    assert store.ticks.read().count() == store.daily_files.read().count() == 1
    run(
        "warehouse-load",
        "--pages",
        pages_path,
        "--store",
        root,
        "--closes",
        "17:30",
        "--strict",
    )
    assert store.warehouse.read().count() == 2


def test_option_chain_downloads_are_archived_and_parsed(spark, landing, root):
    mtime = instant("2025-02-07 10:00").timestamp()
    for name in ("chain (1).csv", "chain (2).csv.crdownload"):
        os.utime(
            put(landing / "chains/A/13-Feb-2025" / name, "strike,put_ltp\n100,2.5\n"),
            (mtime, mtime),
        )
    run("chain-archive", "--landing", landing, "--store", root)
    run("chain-quotes", "--landing", landing, "--store", root)

    store = OptionStore(spark, root)
    archived_df = store.archive.read().select("file_path", "line")
    assert_same_rows(archived_df, [("chains/A/13-Feb-2025/chain (1).csv", "100,2.5")])
    assert_same_rows(
        store.quotes.read().select("side", "last_price"), [("call", None), ("put", 2.5)]
    )


def test_streams_ingest_new_csv_files_incrementally(spark, landing, root):
    for day in (8, 6):
        put(
            landing / f"snapshots/c/video_data_2025-01-0{day}.csv",
            make_snapshot_csv([("A", "", 1.0, "", "", day, 1)]),
        )
        mtime = instant(f"202{day}-01-01 10:00").timestamp()
        chain_path = put(
            landing / f"chains/A/13-Feb-2025/chain ({day}).csv",
            f"strike,put_ltp\n100,{day}\n",
        )
        os.utime(chain_path, (mtime, mtime))
        for job in ("snapshots", "latest-quotes"):
            run("stream", "--job", job, "--landing", landing, "--store", root)

    history_df = with_history_text(CatalogStore(spark, root).cumulative.read()).select(
        "history"
    )
    assert_same_rows(
        history_df, [("2025-01-06:6:1",), ("2025-01-06:6:1|2025-01-08:8:1",)]
    )
    assert_same_rows(
        OptionStore(spark, root).latest_quotes.read().select("last_price"),
        [(None,), (8.0,)],
    )


def test_queries_are_run_by_name(spark, awkward_dir, tmp_path):
    run(
        "query",
        "--name",
        "next_expiries",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "result",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_sql(awkward_dir, "next_expiries"),
    )
    with pytest.raises(SystemExit, match="no query nonsense"):
        run("query", "--name", "nonsense", "--data", awkward_dir)


def test_export_requires_jdbc_url(spark, awkward_dir):
    with pytest.raises(SystemExit, match="JDBC URL"):
        run("tick-export", "--ticks", awkward_dir / "ticks.parquet")
