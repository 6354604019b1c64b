"""Parsers for raw video API responses: channels, playlist pages and video details.

A response body is readable if it is a single, complete JSON object with an ``items`` array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from snaptide.functions.parsing import duration_seconds, null_if_empty, whole_number
from snaptide.functions.reuse import compute_once, let

CHANNEL_ITEM_SCHEMA = (
    "struct<contentDetails: struct<relatedPlaylists: struct<uploads: string>>>"
)

PLAYLIST_ITEM_SCHEMA = "struct<snippet: struct<resourceId: struct<videoId: string>>>"

# The API returns counters as JSON strings, which would parse as null if declared as bigint.
VIDEO_ITEM_SCHEMA = """struct<
    id: string,
    snippet: struct<title: string, publishedAt: string, tags: array<string>, categoryId: string>,
    contentDetails: struct<duration: string>,
    statistics: struct<viewCount: string, likeCount: string>
>"""

REQUIRED_VIDEO_FIELDS = (
    "title",
    "publish_date",
    "category",
    "duration_in_seconds",
    "view_count",
    "like_count",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_channel_playlists(responses: DataFrame) -> DataFrame:
    """Extract the uploads playlist ID, if any, from the first item of each channel response."""
    uploads_playlist_id = get(
        col("answer.items"), 0
    ).contentDetails.relatedPlaylists.uploads
    return _with_parsed_body(responses, CHANNEL_ITEM_SCHEMA).select(
        "response_id",
        col("request_key").alias("channel_id"),
        "fetched_at",
        uploads_playlist_id.alias("playlist_id"),
    )


def parse_playlist_pages(pages: DataFrame) -> DataFrame:
    """Parse each playlist page into ``video_ids`` (null if unreadable) and ``next_token`` (null on the last page)."""
    return _with_parsed_body(pages, PLAYLIST_ITEM_SCHEMA).select(
        "response_id",
        col("request_key").alias("playlist_id"),
        "fetched_at",
        "page_token",
        null_if_empty(col("answer.nextPageToken")).alias("next_token"),
        col("answer.items.snippet.resourceId.videoId").alias("video_ids"),
    )


def explode_playlist_items(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode playlist pages into one row per item, with a 1-based ``item_no``.

    With ``keep_empty``, a page without items produces one row with a null ``item_no``.
    """
    items_df = _explode_items(
        parse_playlist_pages(pages), "video_ids", "video_id"
    ).select(
        "response_id",
        (col("position") + 1).alias("item_no"),
        "playlist_id",
        "fetched_at",
        "video_id",
        col("next_token").isNull().alias("is_last"),
        "readable",
    )
    return items_df if keep_empty else items_df.filter(col("item_no").isNotNull())


def parse_video_items(responses: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Parse video responses into one typed row per item, with a 1-based ``item_no``.

    The API omits tags and counters that a video does not have; they default to an empty array and zero.
    ``is_valid`` is true if all required fields can be parsed. With ``keep_empty``, a response without
    items produces one row with a null ``item_no``.
    """
    parsed_df = _with_parsed_body(responses, VIDEO_ITEM_SCHEMA).select(
        "response_id",
        col("request_key").alias("playlist_id"),
        "fetched_at",
        "answer.items",
    )
    items_df = _explode_items(parsed_df, "items", "item")
    if not keep_empty:
        items_df = items_df.filter(col("position").isNotNull())
    item = col("item")
    typed_df = items_df.select(
        "response_id",
        (col("position") + 1).alias("item_no"),
        "playlist_id",
        "fetched_at",
        "readable",
        item.id.alias("video_id"),
        item.snippet.title.alias("title"),
        item.snippet.publishedAt.alias("publish_date"),
        item.contentDetails.duration.alias("duration_text"),
        duration_seconds(item.contentDetails.duration).alias("duration_in_seconds"),
        coalesce(item.snippet.tags, array()).alias("tags"),
        item.snippet.categoryId.alias("category"),
        _parse_counter(item.statistics, "viewCount").alias("view_count"),
        _parse_counter(item.statistics, "likeCount").alias("like_count"),
    )
    return typed_df.withColumn(
        "is_valid", least(*(col(name).isNotNull() for name in REQUIRED_VIDEO_FIELDS))
    )


def _explode_items(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode ``array_col`` into ``item_col``, adding ``position`` and a ``readable`` flag for non-null arrays."""
    # Check for null before exploding; otherwise Spark would copy the whole array into every output row.
    flagged_df = df.withColumn("readable", col(array_col).isNotNull())
    return flagged_df.select(
        "*", posexplode_outer(array_col).alias("position", item_col)
    ).drop(array_col)


def _parse_counter(statistics: Column, field_name: str) -> Column:
    return when(
        statistics.isNotNull(), whole_number(coalesce(statistics[field_name], lit("0")))
    )


def _with_parsed_body(responses: DataFrame, item_schema: str) -> DataFrame:
    """Add the parsed body as the ``answer`` column. Its ``items`` field is null if the body is unreadable."""

    def parse_each_item(untyped: Column) -> Column:
        return untyped.withField(
            "items",
            transform(untyped["items"], lambda item: from_json(item, item_schema)),
        )

    def with_fallback(typed: Column) -> Column:
        # Spark nulls the whole array if any element is not an object, so fall back to parsing each item.
        return when(typed["items"].isNotNull(), typed).otherwise(
            let(_parse_body("string"), parse_each_item)
        )

    return compute_once(responses, answer=let(_parse_body(item_schema), with_fallback))


def _parse_body(item_schema: str) -> Column:
    # from_json ignores content after the first value, so wrap the body in an array followed by a sentinel. Trailing
    # content then fails to parse or displaces the sentinel, which a body cannot forge because it is the body's hash.
    sentinel = xxhash64("body").cast("string")
    envelope = concat(
        lit("["), col("body"), lit(',{"nextPageToken":"'), sentinel, lit('"}]')
    )
    parsed = from_json(
        envelope,
        f"array<struct<nextPageToken: string, items: array<{item_schema}>>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed, lambda pair: when(get(pair, 1).nextPageToken == sentinel, get(pair, 0))
    )
