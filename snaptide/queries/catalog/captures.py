"""Queries over raw video API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, date_sub, size

from snaptide.functions.clock import in_capture_window, to_local_date, local_time
from snaptide.operators.catalog import captures
from snaptide.operators.catalog.videos import flatten_observations
from snaptide.plans.videos import upsert_videos
from snaptide.queries.catalog._inputs import create_empty_store, read_responses
from snaptide.settings import LOCAL_ZONE, CaptureWindow
from snaptide.sources.datasets import load
from snaptide.sources.responses import (
    parse_channel_playlists,
    explode_playlist_items,
    parse_video_items,
)
from snaptide.streaming.catalog import read_matched_videos, start_capture_match
from snaptide.streaming.replay import replay

_ITEM_KEYS = ("response_id", "item_no")


def channel_uploads(
    spark: SparkSession, data_dir: str, window: CaptureWindow = CaptureWindow()
) -> DataFrame:
    """Return each channel response's uploads playlist and whether it was fetched in the nightly window."""
    return parse_channel_playlists(load(spark, data_dir, "channel_responses")).select(
        "response_id",
        "channel_id",
        to_local_date(col("fetched_at"), window.zone).alias("capture_date"),
        in_capture_window(col("fetched_at"), window).alias("in_window"),
        "playlist_id",
    )


def capture_window_filter(
    spark: SparkSession, data_dir: str, window: CaptureWindow = CaptureWindow()
) -> DataFrame:
    """Filter channel responses to captures that started in the nightly window."""
    return load(spark, data_dir, "channel_responses").filter(
        in_capture_window(col("fetched_at"), window)
    )


def local_date_keys(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Derive the local time and the current and previous date keys for each channel response."""
    local_date = to_local_date(col("fetched_at"), zone)
    return load(spark, data_dir, "channel_responses").select(
        "response_id",
        local_time(col("fetched_at"), zone).alias("local_time"),
        local_date.cast("string").alias("today"),
        date_sub(local_date, 1).cast("string").alias("yesterday"),
    )


def playlist_video_ids(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Explode playlist pages into one row per video ID, with a last-page flag."""
    return explode_playlist_items(load(spark, data_dir, "playlist_pages")).select(
        *_ITEM_KEYS,
        "playlist_id",
        to_local_date(col("fetched_at"), zone).alias("capture_date"),
        "video_id",
        "is_last",
    )


def playlist_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each capture's pagination tokens form a complete chain from first page to last."""
    return captures.walk_pages(load(spark, data_dir, "playlist_pages"))


def video_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested video responses into one typed row per item, with a validity flag."""
    return parse_video_items(load(spark, data_dir, "video_responses")).select(
        *_ITEM_KEYS,
        "video_id",
        "title",
        "publish_date",
        "duration_in_seconds",
        array_join("tags", "|").alias("tags"),
        "category",
        "view_count",
        "like_count",
        "is_valid",
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video item's ISO-8601 duration and its parsed value in seconds."""
    return parse_video_items(load(spark, data_dir, "video_responses")).select(
        *_ITEM_KEYS, "duration_text", "duration_in_seconds"
    )


def json_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video item's tag, view and like counts, defaulting to zero for fields the API omitted."""
    items = parse_video_items(load(spark, data_dir, "video_responses"))
    return items.select(
        *_ITEM_KEYS, size("tags").alias("tag_count"), "view_count", "like_count"
    )


def playlist_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each capture's channel, playlist and video details, dropping video IDs without details."""
    responses = read_responses(spark, data_dir)
    matched = captures.capture_videos(responses.pages, responses.videos).filter(
        "matched"
    )
    return matched.join(
        captures.captures_of(responses.channels), captures.CAPTURE
    ).select(
        "channel_id",
        *captures.CAPTURE,
        "video_id",
        "detail.title",
        "detail.view_count",
        "detail.like_count",
    )


def capture_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's outcome: accepted as the channel's daily snapshot, or the skip or failure reason."""
    responses = read_responses(spark, data_dir)
    videos = captures.capture_videos(responses.pages, responses.videos)
    return captures.assess_captures(responses.channels, videos).drop("playlist_id")


def unresolved_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist videos missing from snapshots because no details were received for them."""
    responses = read_responses(spark, data_dir)
    return captures.unresolved_videos(
        captures.capture_videos(responses.pages, responses.videos)
    )


def video_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses by video ID, one day at a time, and return the videos table."""
    store = create_empty_store(spark)
    upsert_videos(load(spark, data_dir, "video_responses"), store)
    return flatten_observations(store.videos.read())


def stream_capture_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay playlist pages and video details as two streams and return the matched videos."""
    store = create_empty_store(spark)
    datasets = {
        name: load(spark, data_dir, name)
        for name in ("playlist_pages", "video_responses")
    }
    replay(datasets, partial(start_capture_match, store=store))
    return read_matched_videos(store)
