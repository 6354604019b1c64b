"""Queries that read, write and stage daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from snaptide import schemas
from snaptide.operators.catalog import daily
from snaptide.operators.catalog.captures import (
    accepted_snapshots,
    capture_videos,
    assess_captures,
)
from snaptide.plans.snapshots import (
    ingest_snapshots,
    publish_snapshots,
    overwrite_staging_partitions,
    stage_files,
)
from snaptide.queries.catalog._inputs import (
    create_empty_store,
    read_responses,
    snapshots,
)
from snaptide.sinks.files import CsvTable
from snaptide.sources.datasets import load
from snaptide.sources.snapshots import (
    CSV_HEADERS,
    parse_file_records,
    validate_files,
    with_extraction_date,
)
from snaptide.workspace import materialize, materialized, new_scratch_path


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted captures to CSV, publish and stage them, and return the staging table."""
    store = create_empty_store(spark)
    ingest_snapshots(read_responses(spark, data_dir), store)
    return store.staging.read().drop("source_file")


def csv_daily_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted capture's daily CSV and read it back, with tags serialized as a list string."""
    store = create_empty_store(spark)
    responses = read_responses(spark, data_dir)
    with materialized(capture_videos(responses.pages, responses.videos)) as videos:
        store.snapshots.replace_partitions(
            accepted_snapshots(assess_captures(responses.channels, videos), videos)
        )
    return store.snapshots.read()


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly ingest and read back the dated copies it publishes."""
    store = create_empty_store(spark)
    ingest_snapshots(read_responses(spark, data_dir), store)
    return store.published.read()


def snapshot_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all snapshots as CSV partitioned by channel and day, and read them back with values unchanged."""
    store = create_empty_store(spark)
    publish_snapshots(snapshots(spark, data_dir), store)
    return store.published.read()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all snapshots to date-partitioned CSV and read them back with an explicit schema."""
    schema = f"channel_id string, {schemas.SNAPSHOT_RECORD}, extraction_date date"
    export_path = new_scratch_path(spark, "export")
    export_table = CsvTable(
        spark,
        export_path,
        schema,
        ["extraction_date"],
        headings=CSV_HEADERS,
        multiline=True,
    )
    export_table.append(snapshots(spark, data_dir))
    return export_table.read()


def snapshot_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files directly under each channel directory with their date, record count and validation error."""
    files = validate_files(load(spark, data_dir, "snapshot_files"))
    return files.withColumn("records", size("records"))


def non_empty_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot files with no records, which must not overwrite a day's data."""
    files = validate_files(load(spark, data_dir, "snapshot_files"))
    return files.filter(size("records") == 0).drop("records")


def snapshot_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse snapshot files into records dated by file name, and write invalid files to a report."""
    files = materialize(validate_files(load(spark, data_dir, "snapshot_files")))
    create_empty_store(spark).reports.add(
        "faulty_files", files.filter(col("fault").isNotNull()).drop("records")
    )
    return parse_file_records(files)


def date_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extraction date from each channel's snapshot file names, returning null if there is none."""
    return with_extraction_date(
        load(spark, data_dir, "snapshot_rows")
        .select("channel_id", "file_name")
        .distinct()
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each snapshot file."""
    return daily.count_rows_per_file(load(spark, data_dir, "snapshot_rows"))


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project dated snapshot rows onto the staging schema."""
    return daily.to_staging(snapshots(spark, data_dir))


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving files into an empty staging table, each overwriting its channel-day partition."""
    store = create_empty_store(spark)
    stage_files(load(spark, data_dir, "snapshot_files"), store)
    return store.staging.read()


def staging_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full staging table after late-arriving and redelivered files overwrite their partitions."""
    store = create_empty_store(spark)
    overwrite_staging_partitions(snapshots(spark, data_dir), store)
    stage_files(load(spark, data_dir, "snapshot_files"), store)
    return (
        store.staging.read()
        .withColumn("from_file", col("source_file").isNotNull())
        .drop("source_file")
    )


def dedupe_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by title and day, keeping the earliest-published row and the original row count."""
    deduplicated_df = daily.deduplicate_with_counts(snapshots(spark, data_dir))
    return deduplicated_df.select(*daily.CHANNEL_DAY_KEY, *CSV_HEADERS, "copies")


def snapshot_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each title as new, continuing or removed relative to the previous snapshot."""
    return daily.compute_title_changes(snapshots(spark, data_dir))


def replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay order of each channel's snapshots, with the previous and next dates."""
    return daily.build_run_calendar(snapshots(spark, data_dir))


def snapshot_load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each channel's loaded and missing dates, with the previous date a merge would use."""
    return daily.build_load_calendar(snapshots(spark, data_dir))
