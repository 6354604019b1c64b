"""Tests for the jobs that build the cumulative table, covering results, reruns and restarts."""

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from snaptide import schemas
from snaptide.functions.titles import derive_title_labels
from snaptide.operators.catalog.cumulative import COLUMNS, with_history_text
from snaptide.plans.snapshots import Responses, ingest_snapshots
from snaptide.plans.stores import CatalogStore
from snaptide.plans.videos import upsert_videos
from snaptide.settings import TitleRules
from snaptide.sources.datasets import load
from tests.samples import (
    make_channel_response,
    make_playlist_response,
    make_snapshot_csv,
    make_video_response,
    make_video_item,
)
from tests.support import (
    QUERIES,
    assert_same_rows,
    create_df,
    instant,
    run_reference_sql,
    to_tuples,
    unreadable,
)


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path / "store"))


def day(day_of_month):
    return date(2025, 1, day_of_month)


def snapshot_rows(spark, rows):
    file_rows = [
        (channel, f"video_data_{day(day_of_month)}.csv", *rest)
        for channel, day_of_month, *rest in rows
    ]
    return create_df(
        spark,
        schemas.SNAPSHOT_ROWS,
        [(*row[:5], None, None, row[5], 1) for row in file_rows],
    )


def captures(spark, items_by_start):
    """Build the API responses for one capture of channel ``c`` per start time."""
    starts = list(enumerate(map(instant, items_by_start)))
    item_lists = list(items_by_start.values())
    playlists = [
        make_playlist_response(item["id"] for item in items) for items in item_lists
    ]
    return Responses(
        create_df(
            spark,
            schemas.RESPONSES,
            [(n, start, "c", make_channel_response("p")) for n, start in starts],
        ),
        create_df(
            spark,
            schemas.PLAYLIST_PAGES,
            [(n, start, "p", None, playlists[n]) for n, start in starts],
        ),
        create_df(
            spark,
            schemas.RESPONSES,
            [
                (n, start, "p", make_video_response(*item_lists[n]))
                for n, start in starts
            ],
        ),
    )


def precedence(staged_row):
    *_, published, duration, views, likes = staged_row
    return (
        published is None,
        published or "",
        *((value is None, -(value or 0)) for value in (views, likes, duration)),
    )


def merge_in_python(spark, data_dir, staged_rows):
    """Merge staged snapshots into the stored state row by row and return the written rows and the final table."""
    state = (
        with_history_text(load(spark, str(data_dir), "catalog_state"))
        .toArrow()
        .to_pylist()
    )
    titles_df = create_df(
        spark, "title string", {(None,), *((row[2],) for row in staged_rows)}
    )
    labelled_df = titles_df.withColumns(derive_title_labels(col("title"), TitleRules()))
    labels = {row["title"]: row for row in labelled_df.toArrow().to_pylist()}
    snapshots = defaultdict(dict)
    for row in sorted(staged_rows, key=precedence):
        snapshots[row[1], row[0]].setdefault(row[2], row[3:])

    written_rows = []
    for (run_date, channel), snapshot in sorted(snapshots.items()):
        channel_rows = [
            row
            for row in state
            if row["channel_id"] == channel and row["extraction_date"]
        ]
        previous_date = max(
            (
                row["extraction_date"]
                for row in channel_rows
                if row["extraction_date"] < run_date
            ),
            default=None,
        )
        previous_rows = [
            row for row in channel_rows if row["extraction_date"] == previous_date
        ]
        existing_titles = {row["title"] for row in previous_rows} - {None}
        pairs = [
            (
                row,
                snapshot.get(row["title"]) if row["title"] in existing_titles else None,
            )
            for row in previous_rows
        ]
        pairs += [
            (dict.fromkeys(COLUMNS) | {"title": title}, snapshot[title])
            for title in snapshot.keys() - existing_titles
        ]

        merged_rows = []
        for old, new in pairs:
            row = old | {
                "channel_id": channel,
                "run_date": run_date,
                "extraction_date": new and run_date,
            }
            row |= {} if row["title"] in existing_titles else labels[row["title"]]
            if (
                new
                and row["publish_date"] is None
                and re.match(r"\d{4}-(?!02-30)", new[0] or "")
            ):
                row["publish_date"] = date.fromisoformat(new[0][:10])
            if new and row["duration_in_seconds"] is None and new[1] is not None:
                row["duration_in_seconds"] = round(new[1])
            history_entry = (
                f"{run_date}:{new[2]}:{new[3]}".replace("None", "") if new else "::"
            )
            merged_rows.append(
                row
                | {
                    "history": "|".join(
                        filter(None, [old.get("history"), history_entry])
                    )
                }
            )
        state = [
            row
            for row in state
            if (row["channel_id"], row["run_date"]) != (channel, run_date)
        ] + merged_rows
        written_rows += merged_rows
    return written_rows, state


def test_nightly_job_matches_reference_merge(spark, any_dir):
    expected, _ = merge_in_python(
        spark, any_dir, run_reference_sql(any_dir, "snapshot_ingest")
    )
    result_df = QUERIES["catalog_daily_run"](spark, str(any_dir))
    assert expected
    assert_same_rows(
        result_df, [[row[name] for name in result_df.columns] for row in expected]
    )


def test_folder_replay_matches_reference_merge(spark, any_dir):
    nightly_rows = run_reference_sql(any_dir, "snapshot_ingest")
    nightly_partitions = {row[:2] for row in nightly_rows}
    late_rows = [
        row[:-1]
        for row in run_reference_sql(any_dir, "partition_replace")
        if row[:2] not in nightly_partitions
    ]
    _, expected = merge_in_python(spark, any_dir, nightly_rows + late_rows)
    result_df = QUERIES["catalog_folder_replay"](spark, str(any_dir))
    assert_same_rows(
        result_df, [[row[name] for name in result_df.columns] for row in expected]
    )


def make_state_row(channel, snapshot_date, guest="By hand", history=None):
    history = [(snapshot_date, 1, 1)] if history is None else history
    return (
        channel,
        "A",
        guest,
        None,
        None,
        True,
        False,
        False,
        snapshot_date,
        history,
        snapshot_date,
    )


def create_late_snapshot_df(spark, channel, day_of_month, views):
    content = make_snapshot_csv([("A", None, 1.0, None, None, views, 1)])
    return create_df(
        spark,
        schemas.WHOLE_FILES,
        [(f"snapshots/{channel}/video_data_{day(day_of_month)}.csv", None, content)],
    )


def test_store_rejects_mismatched_bucket_count(spark, store):
    store.cumulative.append(
        create_df(spark, schemas.CUMULATIVE, [make_state_row("c", day(5))])
    )
    with pytest.raises(ValueError, match="not written with 3 buckets"):
        CatalogStore(spark, store.root, shards=3).cumulative.read()


def test_invalid_captures_are_reported_without_overwriting_data(spark, store):
    ingest_snapshots(
        captures(spark, {"2025-01-06 23:00": [make_video_item("v")]}), store
    )
    rows_before = [
        to_tuples(table.read())
        for table in (store.snapshots, store.published, store.staging)
    ]
    invalid_captures = {
        "2025-01-06 23:01": [],
        "2025-01-06 23:02": [
            make_video_item("v"),
            make_video_item("w", duration="45 min"),
        ],
        "2025-01-06 23:06": [make_video_item("w")],
    }
    assert ingest_snapshots(captures(spark, invalid_captures), store) == []

    assert [
        to_tuples(table.read())
        for table in (store.snapshots, store.published, store.staging)
    ] == rows_before
    outcomes_df = store.reports.read("captures").select("outcome")
    assert_same_rows(
        outcomes_df, [("accepted",), ("empty",), ("bad_item",), ("outside_window",)]
    )
    assert_same_rows(
        store.reports.read("saved_snapshots").drop("reported_at"), [("c", day(6), 1)]
    )


def test_video_upsert_is_independent_of_load_order(spark, store, tmp_path, awkward_dir):
    responses_df = load(spark, str(awkward_dir), "video_responses")
    upsert_videos(responses_df, store)
    out_of_order_store = CatalogStore(spark, str(tmp_path / "newest_first"))
    upsert_videos(
        responses_df.filter(col("fetched_at") > instant("2025-02-04")),
        out_of_order_store,
    )
    with unreadable(tmp_path.glob("newest_first/videos/*/*")):
        upsert_videos(
            responses_df.filter(col("fetched_at") < instant("2025-02-03")),
            out_of_order_store,
        )
    upsert_videos(responses_df, out_of_order_store)

    assert_same_rows(out_of_order_store.videos.read(), store.videos.read())
    assert_same_rows(
        out_of_order_store.invalid_items.read(), store.invalid_items.read()
    )
    assert not store.invalid_items.read().isEmpty()
