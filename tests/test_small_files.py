"""Tests for CSV tables partitioned by date and key, whose files are written, moved and read on executors."""

import re
from datetime import date
from functools import partial
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from snaptide import filesystem, schemas
from snaptide.plans.snapshots import Responses, ingest_snapshots, publish_snapshots
from snaptide.plans.stores import CatalogStore, MarketStore
from snaptide.session import unless_set
from snaptide.sinks import cumulative, small_files
from snaptide.sinks.files import CsvTable
from snaptide.sources.responses import explode_playlist_items, parse_video_items
from snaptide.streaming.quotes import start_tick_fanout
from snaptide.streaming.replay import replay
from tests.samples import (
    make_channel_response,
    make_playlist_response,
    make_quote_page,
    make_video_response,
    make_video_item,
)
from tests.support import assert_same_rows, create_df, instant

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
SNAPSHOT_SCHEMA = f"channel_id string, extraction_date date, {schemas.SNAPSHOT_RECORD}"


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path))


@pytest.fixture
def landed(spark):
    start = instant("2025-01-06 23:00")
    return Responses(
        create_df(
            spark, schemas.RESPONSES, [(1, start, "c", make_channel_response("p"))]
        ),
        create_df(
            spark,
            schemas.PLAYLIST_PAGES,
            [(1, start, "p", None, make_playlist_response(["v"]))],
        ),
        create_df(
            spark,
            schemas.RESPONSES,
            [(1, start, "p", make_video_response(make_video_item("v", views="12")))],
        ),
    )


def record(channel_id, title, extraction_date=MONDAY):
    return channel_id, extraction_date, title, None, 1.5, title, None, 7, None


def read_partition_files(table_dir):
    return {
        str(file.parent.relative_to(table_dir)): file.read_bytes()
        for file in table_dir.glob("*/*/*")
    }


def forbid_driver_file_io(*tables, methods=("_save", "_load")):
    """Make the writes and scans fail in which the driver would handle each file."""
    for table in tables:
        for method in methods:
            setattr(
                table,
                method,
                mock.Mock(
                    side_effect=AssertionError("the driver would handle each file")
                ),
            )


def test_publish_avoids_driver_file_io_and_overwrites_only_matching_partitions(
    spark, store, tmp_path
):
    forbid_driver_file_io(store.snapshots, store.published)
    other_rows = [record("c", "A", TUESDAY), record("d", "NA"), record("d", "NA")]
    publish_snapshots(
        create_df(spark, SNAPSHOT_SCHEMA, [record("c", "old"), *other_rows]), store
    )
    (old_file,) = tmp_path.glob(f"published/extraction_date={MONDAY}/channel_id=c/*")
    publish_snapshots(create_df(spark, SNAPSHOT_SCHEMA, [record("c", "new")]), store)
    publish_snapshots(create_df(spark, SNAPSHOT_SCHEMA, []), store)

    assert_same_rows(store.published.read(), [record("c", "new"), *other_rows])
    assert_same_rows(store.snapshots.read_partitions([TUESDAY]), other_rows[:1])
    assert not old_file.exists() and len(list(old_file.parent.iterdir())) == 1
    assert not list(tmp_path.glob("*/.*"))


def test_partition_paths_and_contents_match_on_any_file_system(spark, store, tmp_path):
    texts = [
        "",
        "a/b",
        "a%2Fb",
        "k=v:*?",
        " a b+ ",
        '#"\\',
        "{[^']}",
        "a\nb",
        "a\rb",
        "..",
        "a,b",
    ]
    rows = [record(text, text or None) for text in texts]
    store.snapshots.replace_partitions(create_df(spark, SNAPSHOT_SCHEMA, rows))
    CsvTable.replace_partitions(
        store.published, create_df(spark, SNAPSHOT_SCHEMA, rows)
    )

    assert read_partition_files(tmp_path / "snapshots") == read_partition_files(
        tmp_path / "published"
    )
    assert_same_rows(store.published.read(), rows)
    assert filesystem.mounted_path(spark, f"file://{tmp_path}") == str(tmp_path)


def test_large_and_multipart_snapshots_are_fully_replaced(spark, store, tmp_path):
    for title in ("first", "second"):
        store.snapshots.append(
            create_df(spark, SNAPSHOT_SCHEMA, [record("parts", title)])
        )
    small_df = create_df(
        spark, SNAPSHOT_SCHEMA, [record("parts", "new"), record("small", "new")]
    )
    large_df = create_df(spark, SNAPSHOT_SCHEMA, [record("large", "new")]).crossJoin(
        spark.range(small_files.ROWS_PER_TASK + 1)
    )
    store.snapshots.replace_partitions(small_df.union(large_df.drop("id")))

    expected_counts = [
        ("large", "new", small_files.ROWS_PER_TASK + 1),
        ("parts", "new", 1),
        ("small", "new", 1),
    ]
    assert_same_rows(
        store.snapshots.read().groupBy("channel_id", "title").count(), expected_counts
    )


@pytest.mark.parametrize("stopped_half_way", [False, True])
def test_commit_part_completes_replacement_on_task_retry(tmp_path, stopped_half_way):
    partition_dir = tmp_path / "day"
    part_file = tmp_path / "part-new.csv"
    partition_dir.mkdir()
    (partition_dir / "part-old.csv").write_text("old")
    part_file.write_text("new")
    if stopped_half_way:
        part_file.replace(partition_dir / "part-old.csv")
    for _ in range(2):
        small_files._commit_part(str(partition_dir), str(part_file), replace=True)
    assert {file.name: file.read_text() for file in partition_dir.iterdir()} == {
        "part-new.csv": "new"
    }


@pytest.mark.parametrize(
    ("sound", "message"), [("Title", "header"), ("1.5", "malformed record")]
)
def test_reading_corrupt_snapshot_fails(spark, store, tmp_path, sound, message):
    store.snapshots.replace_partitions(
        create_df(spark, SNAPSHOT_SCHEMA, [record("c", "A")])
    )
    (part_file,) = tmp_path.glob("snapshots/*/*/*")
    # Deliberately corrupted for the test.
    part_file.write_text(part_file.read_text().replace(sound, "junk"))
    with pytest.raises(Exception, match=message):
        store.snapshots.read().collect()


def test_ingest_rerun_publishes_one_identical_copy_without_driver_file_io(
    store, landed, tmp_path
):
    forbid_driver_file_io(store.published)
    for _ in range(2):
        ingest_snapshots(landed, store)
    assert read_partition_files(tmp_path / "published") == read_partition_files(
        tmp_path / "snapshots"
    )
    assert_same_rows(
        store.published.read().select("channel_id", "view_counts"), [("c", 12)]
    )


def test_ingest_stages_and_counts_snapshots_without_driver_file_io(store, landed):
    forbid_driver_file_io(store.snapshots)
    ingest_snapshots(landed, store)
    assert_same_rows(
        store.staging.read().select("channel_id", "view_count"), [("c", 12)]
    )
    assert_same_rows(
        store.reports.read("saved_snapshots").drop("reported_at"), [("c", MONDAY, 1)]
    )


def test_fanout_appends_each_batch_to_both_csv_tables_on_executors(spark, tmp_path):
    market_store = MarketStore(spark, str(tmp_path))
    forbid_driver_file_io(
        market_store.daily_files, market_store.archive, methods=["_save"]
    )
    polls = [
        (poll_id, "A", instant("2025-02-07 10:00"), 200, make_quote_page())
        for poll_id in (1, 2)
    ]
    pages_df = create_df(spark, schemas.QUOTE_PAGES, polls)
    job = partial(
        start_tick_fanout,
        holidays=create_df(spark, schemas.HOLIDAYS, []),
        store=market_store,
    )
    replay({"quote_pages": pages_df}, job, deliveries=2, turn=pages_df.poll_id)
    assert market_store.daily_files.read().count() == 2
    assert_same_rows(market_store.archive.read(), market_store.daily_files.read())


def test_snapshots_with_known_row_counts_are_computed_once(spark, store):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    records = [record("c", "A"), record("c", "B"), record("d", "A")]
    df = create_df(spark, SNAPSHOT_SCHEMA, records)
    counts_df = df.groupBy("channel_id", "extraction_date").agg(
        count("*").alias("row_count")
    )
    store.snapshots.replace_partitions(
        df.mapInArrow(count_rows, SNAPSHOT_SCHEMA), counts_df
    )
    assert rows_computed.value == len(records)
    assert_same_rows(store.snapshots.read(), records)


def test_read_runs_uses_broadcast_join_to_avoid_shuffling_history(
    spark, store, monkeypatch, capsys
):
    key_schema = "channel_id string, run_date date"
    stored_df = create_df(
        spark,
        key_schema,
        [("c", MONDAY), ("c", MONDAY), ("c", TUESDAY), ("d", TUESDAY), (None, MONDAY)],
    )
    store.cumulative.append(
        store.cumulative.empty().unionByName(stored_df, allowMissingColumns=True)
    )
    runs_df = create_df(
        spark,
        key_schema,
        [("c", MONDAY), ("d", TUESDAY), ("d", TUESDAY), (None, MONDAY)],
    )
    expected = [("c", MONDAY), ("c", MONDAY), ("d", TUESDAY)]

    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = store.cumulative.read_runs(runs_df)
        actual_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert_same_rows(actual_df.select(*runs_df.columns), expected)
    monkeypatch.setattr(cumulative, "_MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        store.cumulative.read_runs(runs_df).select(*runs_df.columns), expected
    )


def test_publish_copies_files_without_reencoding(spark, store, landed, tmp_path):
    store.published._write_parts = mock.Mock(
        side_effect=AssertionError("the rows would be encoded again")
    )
    forbid_driver_file_io(store.published)
    records = [
        record(channel_id, title)
        for channel_id in ("c", "a/b:%", "", None)
        for title in ("B", "A", 'a,"\n')
    ]
    publish_snapshots(create_df(spark, SNAPSHOT_SCHEMA, records), store)
    ingest_snapshots(landed, store)
    assert read_partition_files(tmp_path / "published") == read_partition_files(
        tmp_path / "snapshots"
    )
    assert store.published.read().count() == 10
    assert not list(tmp_path.glob("*/.*"))


def test_multipart_snapshots_are_fully_copied_and_replaced(spark, store):
    for title in ("first", "second"):
        store.snapshots.append(
            create_df(spark, SNAPSHOT_SCHEMA, [record("from parts", title)])
        )
        store.published.append(
            create_df(spark, SNAPSHOT_SCHEMA, [record("onto parts", title)])
        )
    store.snapshots.append(
        create_df(
            spark,
            SNAPSHOT_SCHEMA,
            [record("onto parts", "new"), record("single", "new")],
        )
    )
    store.published.replace_partitions(store.snapshots.read(), source=store.snapshots)
    expected = [
        ("from parts", "first"),
        ("from parts", "second"),
        ("onto parts", "new"),
        ("single", "new"),
    ]
    assert_same_rows(store.published.read(), [record(*fields) for fields in expected])


def read_records_from_texts(root_dir, texts):
    """Write each text to a CSV file, read them as a single task would, and return records with their file index."""
    paths = [f"file={index}/part.csv" for index in range(len(texts))]
    for path, text in zip(paths, texts):
        (root_dir / path).parent.mkdir(exist_ok=True)
        (root_dir / path).write_bytes(text.encode())
    schema = pa.schema({"title": pa.string(), "tags": pa.string()})
    batches = small_files._read_files(
        [pa.record_batch({"path": paths})], str(root_dir), schema.names, schema
    )
    return [
        (row["title"], row["tags"], int(row["file"]))
        for batch in batches
        for row in batch.to_pylist()
    ]


def test_small_files_are_batched_into_one_parser_call(tmp_path):
    texts = ['title,tags\n"a\n""",x\n,\n', "title,tags\n", "", "title,tags\ntitle,tags"]
    with mock.patch.object(
        small_files.csv, "read_csv", wraps=small_files.csv.read_csv
    ) as read_csv_spy:
        assert read_records_from_texts(tmp_path, texts) == [
            ('a\n"', "x", 0),
            (None, None, 0),
            ("title", "tags", 3),
        ]
    assert read_csv_spy.call_count == 1


# Deliberately irregular files: an unclosed quote, CRLF line endings and a byte order mark.
@pytest.mark.parametrize(
    "odd", ['title,tags\na,"open\n', "title,tags\r\na,b\r\n", "\ufefftitle,tags\na,b\n"]
)
def test_irregular_file_parses_identically_batched_or_alone(tmp_path, odd):
    valid_csv = 'title,tags\n"c",d\n'
    assert read_records_from_texts(tmp_path, [odd, valid_csv]) == [
        *read_records_from_texts(tmp_path, [odd]),
        ("c", "d", 1),
    ]
    with pytest.raises(ValueError, match="file=1/part.csv has a malformed record"):
        read_records_from_texts(tmp_path, [valid_csv, "title,tags\njunk\n", odd])


def test_ingest_reads_only_snapshots_it_wrote(spark, store, landed, tmp_path):
    store.snapshots.replace_partitions(
        create_df(spark, SNAPSHOT_SCHEMA, [record("other", "A")])
    )
    (unrelated_file,) = tmp_path.glob("snapshots/*/*/*")
    # Deliberately corrupted for the test.
    unrelated_file.write_text("junk\n")
    ingest_snapshots(landed, store)
    assert_same_rows(
        store.staging.read().select("channel_id", "view_count"), [("c", 12)]
    )
    assert_same_rows(
        store.published.read().select("channel_id", "view_counts"), [("c", 12)]
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_snapshots_are_read_and_copied_by_key_on_any_file_system(
    spark, store, monkeypatch, mounted
):
    def fake_mounted_path(session, location, mounted_path=filesystem.mounted_path):
        return (
            None if location.startswith(store.root) else mounted_path(session, location)
        )

    expected = [record("a/b:%", "A"), record("a/b:%", "A"), record("", "B", TUESDAY)]
    other_rows = [record("a/b:%", "C", TUESDAY), record("", "D"), record("c", "E")]
    store.snapshots.replace_partitions(
        create_df(spark, SNAPSHOT_SCHEMA, expected + other_rows)
    )
    if not mounted:
        monkeypatch.setattr(filesystem, "mounted_path", fake_mounted_path)
    keys_df = create_df(
        spark, SNAPSHOT_SCHEMA, [*expected, record(None, "F"), record("absent", "G")]
    )
    actual_df = store.snapshots.read_snapshots(keys_df)
    store.published.replace_partitions(actual_df, source=store.snapshots)
    assert_same_rows(actual_df, expected)
    assert_same_rows(store.published.read(), expected)


def test_explode_does_not_copy_source_array_into_each_row(landed, capsys):
    for items_df in (
        explode_playlist_items(landed.pages, keep_empty=True),
        parse_video_items(landed.videos, keep_empty=True),
    ):
        items_df.explain()
        ((array_col, passthrough_cols),) = re.findall(
            r"Generate posexplode\((\w+#\d+)\), \[(.*?)\]", capsys.readouterr().out
        )
        assert array_col not in passthrough_cols.split(", ")
        assert_same_rows(items_df.select("video_id", "readable"), [("v", True)])
