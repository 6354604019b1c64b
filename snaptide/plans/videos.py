"""Maintain the videos table, keyed by video ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snaptide.functions.clock import to_local_date
from snaptide.operators.catalog.videos import to_observations
from snaptide.plans.stores import CatalogStore
from snaptide.settings import LOCAL_ZONE
from snaptide.sinks.files import hash_shard
from snaptide.sources.responses import parse_video_items
from snaptide.workspace import materialized


def upsert_videos(
    responses: DataFrame, store: CatalogStore, zone: str = LOCAL_ZONE
) -> None:
    """Upsert videos from API responses, in one batch per capture date.

    An older item never overwrites a newer one. Items that are invalid or have no ID are quarantined
    in ``invalid_items``.
    """
    is_loadable = col("is_valid") & col("video_id").isNotNull()
    parsed_items = (
        parse_video_items(responses)
        .drop("tags")
        .withColumn("capture_date", to_local_date(col("fetched_at"), zone))
    )
    with materialized(parsed_items) as items:
        store.invalid_items.append_new(
            items.filter(~is_loadable), ["response_id", "item_no"]
        )
        valid_items = items.filter(is_loadable)
        for (day,) in sorted(valid_items.select("capture_date").distinct().collect()):
            observations = to_observations(
                valid_items.filter(col("capture_date") == day)
            )
            store.videos.add(
                observations.withColumn("shard", hash_shard("video_id", store.shards)),
                batch=day.isoformat(),
            )
