"""Queries that build and inspect the cumulative table. Histories are serialized as strings."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, rand, unix_date

from snaptide.filesystem import make_directory
from snaptide.functions.parsing import file_date
from snaptide.functions.titles import LABEL_COLUMNS
from snaptide.operators.catalog import cumulative, state
from snaptide.operators.catalog.daily import (
    CHANNEL_DAY_KEY,
    TITLE_KEY,
    TITLE_DAY_KEY,
    to_staging,
)
from snaptide.operators.common.groups import null_safe_join, with_row_numbers
from snaptide.plans.cumulative import (
    advance,
    backfill,
    mend_table,
    refresh_labels,
    repair,
    replay_folder,
    run_daily,
)
from snaptide.plans.snapshots import ingest_snapshots, overwrite_staging_partitions
from snaptide.plans.stores import CatalogStore
from snaptide.queries.catalog._inputs import (
    NEXT_RUN_DATE,
    create_empty_store,
    read_responses,
    snapshots,
    create_store_with_state,
)
from snaptide.sinks.folders import write_files
from snaptide.sources.datasets import load
from snaptide.sources.snapshots import filter_rows_by_date
from snaptide.streaming.catalog import start_snapshot_ingest
from snaptide.streaming.replay import replay
from snaptide.workspace import materialize


def catalog_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job end to end from raw API responses and return the cumulative rows it writes."""
    store = create_store_with_state(spark, data_dir)
    return _read_merged_rows(store, run_daily(read_responses(spark, data_dir), store))


def cumulative_merge(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Return the merged rows for ``run_date``, carrying existing titles forward and classifying new ones."""
    return _read_merged_rows(
        _create_merged_store(spark, data_dir, run_date), [run_date]
    )


def cumulative_write(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Merge ``run_date`` and return the full cumulative table, with other dates and channels unchanged."""
    return _format_output(
        _create_merged_store(spark, data_dir, run_date).cumulative.read()
    )


def cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire cumulative table from all snapshots in a single job."""
    store = create_empty_store(spark)
    backfill(load(spark, data_dir, "snapshot_rows"), store)
    return _format_output(store.cumulative.read())


def late_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving and redelivered files into a backfilled table and return the rewritten rows."""
    store = create_empty_store(spark)
    backfill(load(spark, data_dir, "snapshot_rows"), store)
    start_dates = repair(load(spark, data_dir, "snapshot_files"), store)
    return _format_output(
        store.cumulative.read()
        .join(start_dates, "channel_id")
        .filter(col("run_date") >= col("start_date"))
    )


def catalog_folder_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a directory of nightly and late-arriving snapshots onto the cumulative table and return the table."""
    nightly_store = create_empty_store(spark)
    store = create_store_with_state(spark, data_dir)
    make_directory(spark, nightly_store.snapshots.path)
    ingest_snapshots(read_responses(spark, data_dir), nightly_store)
    write_files(
        load(spark, data_dir, "snapshot_files"),
        nightly_store.root,
        col("file_path"),
        col("content"),
    )
    replay_folder(nightly_store.root, store)
    return _format_output(store.cumulative.read())


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots with their dates out of order and return the resulting cumulative table."""
    store = create_empty_store(spark)
    epoch_day = coalesce(unix_date(file_date(col("file_name"))), lit(0))
    datasets = {"snapshot_rows": load(spark, data_dir, "snapshot_rows")}
    replay(datasets, partial(start_snapshot_ingest, store=store), turn=epoch_day)
    return _format_output(store.cumulative.read())


def latest_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest cumulative rows, numbered in publish order with removed titles last."""
    return cumulative.with_history_text(
        cumulative.get_latest_listing(to_staging(snapshots(spark, data_dir)))
    )


def order_by_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each channel's latest titles for display by that day's publish date string, with removed titles last."""
    listing = cumulative.get_latest_listing(to_staging(snapshots(spark, data_dir)))
    return listing.orderBy("channel_id", "list_no").select(
        *TITLE_KEY, "publish_date", "extraction_date"
    )


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each title's daily publish date string to a date and its duration to whole seconds."""
    entries = cumulative.build_daily_entries(to_staging(snapshots(spark, data_dir)))
    return entries.select(
        *TITLE_DAY_KEY, "publish_text", "publish_date", "duration_in_seconds"
    )


def previous_snapshot_date(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Return the previous stored date for each channel's merge, defaulting to the day before ``run_date``."""
    state_df = load(spark, data_dir, "catalog_state")
    previous_date = coalesce("extraction_date", lit(run_date - timedelta(days=1)))
    current_df = filter_rows_by_date(load(spark, data_dir, "snapshot_rows"), run_date)
    channels = (
        state_df.select("channel_id").union(current_df.select("channel_id")).distinct()
    )
    channel_dates = channels.join(
        cumulative.get_previous_dates(state_df, run_date), "channel_id", "left"
    )
    return channel_dates.select("channel_id", previous_date.alias("previous_date"))


def table_scan_by_date(
    spark: SparkSession, data_dir: str, day: date = NEXT_RUN_DATE
) -> DataFrame:
    """Stage all snapshots and read back a single day, scanning only that partition."""
    store = create_empty_store(spark)
    overwrite_staging_partitions(snapshots(spark, data_dir), store)
    return store.staging.read_partitions([day]).drop("source_file")


def carry_forward(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Preview the attributes the next merge would assign to each title, without writing anything."""
    return _preview_merge(spark, data_dir, run_date).select(
        *TITLE_KEY, *LABEL_COLUMNS, "publish_date", "duration_in_seconds"
    )


def history_append(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Preview the histories the next merge would start, extend or close."""
    return _preview_merge(spark, data_dir, run_date).select(*TITLE_DAY_KEY, "history")


def cumulative_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run of the stored cumulative table for duplicate rows and corrupt histories."""
    return state.audit_state(load(spark, data_dir, "catalog_state"))


def cumulative_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored cumulative table, sort or restore its histories, and return the repaired table."""
    store = create_store_with_state(spark, data_dir)
    repair_report = mend_table(store).drop("video_stats")
    return null_safe_join(
        _format_output(store.cumulative.read()), repair_report, cumulative.COLUMNS[:-1]
    )


def history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored histories into one row of counts per title and day."""
    return state.unnest_history(load(spark, data_dir, "catalog_state"))


def stored_label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored labels with the current title rules and return them with the previous guest name."""
    store = create_store_with_state(spark, data_dir)
    refresh_labels(store)
    join_keys = ["channel_id", "run_date", "title", "history_length"]
    refreshed_df = store.cumulative.read().withColumn(
        "history_length", array_size("video_stats")
    )

    def number_duplicates(df: DataFrame) -> DataFrame:
        """Number rows that share a join key so that stored rows and report rows join one-to-one."""
        return with_row_numbers(
            df.withColumn("lot", rand()), join_keys, ["lot"], "copy_no"
        ).drop("lot")

    previous_labels = number_duplicates(store.reports.read("former_labels"))
    joined_df = null_safe_join(
        number_duplicates(refreshed_df.select(*join_keys, *LABEL_COLUMNS)),
        previous_labels,
        [*join_keys, "copy_no"],
        "left",
    )
    return joined_df.select(
        "channel_id",
        "run_date",
        "title",
        "old_guest_name",
        *LABEL_COLUMNS,
        "changed",
        "history_length"
    )


def _create_merged_store(
    spark: SparkSession, data_dir: str, run_date: date
) -> CatalogStore:
    store = create_store_with_state(spark, data_dir)
    overwrite_staging_partitions(
        filter_rows_by_date(load(spark, data_dir, "snapshot_rows"), run_date), store
    )
    advance(store, run_date)
    return store


def _preview_merge(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    current_df = to_staging(
        filter_rows_by_date(load(spark, data_dir, "snapshot_rows"), run_date)
    )
    state_df = load(spark, data_dir, "catalog_state")
    previous_dates = cumulative.get_previous_dates(state_df, run_date).join(
        current_df.select("channel_id").distinct(), "channel_id"
    )
    return _format_output(
        cumulative.merge_day(
            current_df,
            state_df.join(previous_dates, CHANNEL_DAY_KEY, "left_semi"),
            run_date,
        )
    )


def _read_merged_rows(store: CatalogStore, run_dates: list[date]) -> DataFrame:
    runs = store.staging.read_partitions(run_dates).select(
        "channel_id", col("extraction_date").alias("run_date")
    )
    return _format_output(store.cumulative.read_runs(materialize(runs.distinct())))


def _format_output(df: DataFrame) -> DataFrame:
    return cumulative.with_history_text(df.select(*cumulative.COLUMNS))
