"""Write daily snapshots to CSV files, their published copies and the staging table."""

from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, rank, when

from snaptide.functions.clock import make_zoned_timestamp
from snaptide.operators.catalog.captures import (
    accepted_snapshots,
    assess_captures,
    capture_videos,
)
from snaptide.operators.catalog.daily import (
    CHANNEL_DAY_KEY,
    count_rows_per_file,
    get_start_dates,
    to_staging,
)
from snaptide.plans.stores import CatalogStore
from snaptide.session import bounded_tasks
from snaptide.settings import CaptureWindow
from snaptide.sources.snapshots import (
    filter_dated_rows,
    parse_file_records,
    validate_all_files,
    with_extraction_date,
)
from snaptide.workspace import CheckpointScope, materialize, materialized


@dataclass(frozen=True)
class Responses:
    """Raw API responses for channels, playlist pages and videos."""

    channels: DataFrame
    pages: DataFrame
    videos: DataFrame

    def on(self, day: date, zone: str) -> "Responses":
        """Return the responses of the captures that started on the given local date."""
        start, end = (
            make_zoned_timestamp(lit(day + timedelta(days=offset)), time.min, zone)
            for offset in (0, 1)
        )
        date_filter = (col("fetched_at") >= start) & (col("fetched_at") < end)
        return Responses(
            self.channels.filter(date_filter),
            self.pages.filter(date_filter),
            self.videos.filter(date_filter),
        )


def ingest_snapshots(
    responses: Responses, store: CatalogStore, window: CaptureWindow = CaptureWindow()
) -> list[date]:
    """Write each accepted capture to its channel's daily CSV, the published copy and the staging table.

    Skipped, failed and empty captures are reported under ``captures`` and overwrite nothing. Row counts
    per snapshot are reported under ``saved_snapshots``. Returns the dates that were staged.
    """
    with (
        materialized(capture_videos(responses.pages, responses.videos)) as videos,
        materialized(assess_captures(responses.channels, videos, window)) as captures,
    ):
        store.reports.add("captures", captures)
        accepted = captures.filter(col("outcome") == "accepted").withColumnRenamed(
            "capture_date", "extraction_date"
        )
        staged_dates = sorted(
            day for (day,) in accepted.select("extraction_date").distinct().collect()
        )
        row_counts = accepted.withColumnRenamed("videos", "row_count")
        store.snapshots.replace_partitions(
            accepted_snapshots(captures, videos), row_counts
        )

        with materialized(store.snapshots.read_snapshots(accepted)) as saved_rows:
            store.published.replace_partitions(saved_rows, source=store.snapshots)
            overwrite_staging_partitions(saved_rows, store)
            store.reports.add(
                "saved_snapshots",
                saved_rows.groupBy(*CHANNEL_DAY_KEY).agg(count("*").alias("row_count")),
            )
    return staged_dates


def publish_snapshots(snapshots: DataFrame, store: CatalogStore) -> None:
    """Overwrite the CSV and the published copy for each channel and extraction date in ``snapshots``.

    Only partitions with input rows are overwritten, so an empty snapshot never replaces existing data.
    """
    with materialized(store.snapshots.conform(snapshots)) as rows:
        store.snapshots.replace_partitions(rows)
        store.published.replace_partitions(rows, source=store.snapshots)


def overwrite_staging_partitions(
    snapshots: DataFrame, store: CatalogStore, partition_keys: DataFrame | None = None
) -> None:
    """Overwrite the staging rows for each channel and extraction date in ``snapshots``.

    ``partition_keys`` optionally provides the same channels and dates from a DataFrame that is cheaper to compute.
    """
    source_file = col("file_path") if "file_path" in snapshots.columns else lit(None)
    rows = to_staging(snapshots).withColumn("source_file", source_file)
    with bounded_tasks(rows.sparkSession):
        store.staging.replace_slices(
            rows,
            (snapshots if partition_keys is None else partition_keys)
            .select(*CHANNEL_DAY_KEY)
            .distinct(),
        )


def stage_rows(rows: DataFrame, store: CatalogStore) -> None:
    """Stage snapshot rows by the date in their file name. Files without one are reported under ``undated_files``."""
    files = with_extraction_date(count_rows_per_file(rows))
    store.reports.add(
        "undated_files",
        files.filter(col("extraction_date").isNull()).drop("extraction_date"),
    )
    overwrite_staging_partitions(filter_dated_rows(rows), store)


def stage_files(files: DataFrame, store: CatalogStore) -> DataFrame:
    """Stage whole snapshot files, and return the earliest overwritten dates (see ``get_start_dates``).

    Files are deduplicated per channel and date, preferring the nightly job's file and then the last path in
    sort order. The rest are marked ``superseded``. Superseded and invalid files are not loaded, and are
    reported under ``rejected_files``.
    """
    fault = col("fault")
    precedence = when(~col("is_nightly"), col("file_path")).desc_nulls_first()
    is_superseded = (
        rank().over(Window.partitionBy(*CHANNEL_DAY_KEY).orderBy(precedence)) > 1
    )
    with CheckpointScope() as checkpoints, bounded_tasks(files.sparkSession):
        validated_files = checkpoints.write(validate_all_files(files))
        valid_files = validated_files.filter(fault.isNull())
        superseded_flags = valid_files.select(
            "file_path", when(is_superseded, "superseded").alias("fault")
        )
        rejected_files = checkpoints.write(
            validated_files.select("file_path", fault)
            .union(superseded_flags)
            .filter(fault.isNotNull())
        )
        store.reports.add("rejected_files", rejected_files)
        overwrite_staging_partitions(
            parse_file_records(
                valid_files.join(rejected_files, "file_path", "left_anti")
            ),
            store,
            valid_files,
        )
        return materialize(get_start_dates(valid_files))
