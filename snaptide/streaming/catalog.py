"""Streaming jobs that ingest snapshots and API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from snaptide.functions.clock import to_local_date
from snaptide.operators.catalog.captures import CAPTURE
from snaptide.operators.catalog.daily import get_start_dates
from snaptide.plans.cumulative import rebuild_from, repair
from snaptide.plans.snapshots import overwrite_staging_partitions
from snaptide.plans.stores import CatalogStore
from snaptide.settings import LOCAL_ZONE, TitleRules
from snaptide.sources.folders import read_whole_files
from snaptide.sources.responses import explode_playlist_items, parse_video_items
from snaptide.sources.snapshots import filter_dated_rows, validate_all_files
from snaptide.streaming.runner import Progress, start
from snaptide.workspace import materialized


def start_snapshot_ingest(
    rows: DataFrame,
    store: CatalogStore,
    progress: Progress,
    rules: TitleRules = TitleRules(),
) -> StreamingQuery:
    """Stage incoming snapshots and rebuild each affected channel from its earliest date in the batch.

    An in-order day is merged with a single stored day; a late-arriving day also rebuilds all later days.
    All rows for a given channel and day must arrive in the same batch.
    """

    def process_batch(snapshots: DataFrame, _batch_key: str) -> None:
        overwrite_staging_partitions(snapshots, store)
        with materialized(get_start_dates(snapshots)) as start_dates:
            rebuild_from(start_dates, store, rules)

    return start(
        filter_dated_rows(rows).drop("tags", "category"), process_batch, progress
    )


def start_snapshot_file_stream(
    landing_dir: str,
    store: CatalogStore,
    progress: Progress,
    rules: TitleRules = TitleRules(),
) -> StreamingQuery:
    """Like ``start_snapshot_ingest``, for files under ``landing_dir/snapshots``, using the ``stage_files`` rules.

    A file in a later batch overwrites the data for its day. Zero-byte files never reach a stream, so they are
    reported on every startup.
    """
    existing_files = read_whole_files(store.spark, landing_dir, "snapshots")
    empty_files = validate_all_files(
        existing_files.filter(col("modified_at").isNull()).withColumn(
            "content", lit("")
        )
    )
    store.reports.add("rejected_files", empty_files.select("file_path", "fault"))
    file_stream = read_whole_files(store.spark, landing_dir, "snapshots", stream=True)
    return start(
        file_stream, lambda files, _batch_key: repair(files, store, rules), progress
    )


def start_capture_match(
    pages: DataFrame,
    details: DataFrame,
    store: CatalogStore,
    progress: Progress,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Match playlist entries to valid video details per capture. The table buffers whichever side arrives first."""
    keys = ("video_id", *CAPTURE)
    detail = struct(
        "response_id", "item_no", "title", "view_count", "like_count"
    ).alias("detail")
    listings_df = explode_playlist_items(pages).select(*keys, lit(True).alias("listed"))
    valid_details_df = (
        parse_video_items(details)
        .filter("is_valid")
        .select(*keys, lit(False).alias("listed"), detail)
    )
    combined_df = listings_df.unionByName(
        valid_details_df, allowMissingColumns=True
    ).filter(col("video_id").isNotNull())
    dated_df = combined_df.withColumn(
        "capture_date", to_local_date(col("fetched_at"), zone)
    )
    return start(dated_df, store.capture_videos.add, progress)


def read_matched_videos(store: CatalogStore) -> DataFrame:
    """Return videos that have both a playlist entry and a valid detail record, using the latest details."""
    matched_df = store.capture_videos.read().filter(
        col("listed") & col("detail").isNotNull()
    )
    return matched_df.select(
        *CAPTURE, "video_id", "detail.title", "detail.view_count", "detail.like_count"
    )
