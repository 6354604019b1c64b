"""Videos keyed by ID, so that their identity is unaffected by renames and duplicate titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from snaptide.functions.clock import to_local_date
from snaptide.settings import LOCAL_ZONE

_RECENCY_COLUMNS = ("fetched_at", "response_id", "item_no")
_LATEST_VALUE_COLUMNS = (
    "playlist_id",
    "title",
    "duration_in_seconds",
    "view_count",
    "like_count",
)


def to_observations(items: DataFrame) -> DataFrame:
    """Convert each video item to an observation, initializing both ``earliest`` and ``latest`` from it."""
    return items.select(
        "video_id",
        struct(*_RECENCY_COLUMNS, "title").alias("earliest"),
        struct(*_RECENCY_COLUMNS, *_LATEST_VALUE_COLUMNS).alias("latest"),
    )


def combine_sightings(seen: DataFrame) -> DataFrame:
    """Merge observations into one row per video. The merge is order-independent and idempotent."""
    return seen.groupBy("video_id", "shard").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def combine_halves(halves: DataFrame) -> DataFrame:
    """Merge partial records into one row per capture and video, with its ``listed`` flag and latest ``detail``, if any."""
    by_video = halves.groupBy("video_id", "playlist_id", "fetched_at", "capture_date")
    return by_video.agg(
        bool_or("listed").alias("listed"), F.max("detail").alias("detail")
    )


def flatten_observations(seen: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Flatten merged observations into top-level columns."""
    return seen.select(
        "video_id",
        "latest.playlist_id",
        "latest.title",
        col("earliest.title").alias("first_title"),
        "latest.duration_in_seconds",
        "latest.view_count",
        "latest.like_count",
        to_local_date(col("earliest.fetched_at"), zone).alias("first_seen"),
        to_local_date(col("latest.fetched_at"), zone).alias("last_seen"),
    )
