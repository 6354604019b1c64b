"""Synthetic HTML pages, API responses and CSV files in the raw formats that collectors write to the landing zone."""

import csv
import io
import json

from snaptide.sources.snapshots import CSV_HEADERS


def make_quote_page(
    price="23,559.95",
    time="Feb 7, 9:15:00 AM",
    price_class="YMlKec fxKbKc",
    time_class="ygUjEc",
):
    return (
        f'<html><body><div class="strip">1,505.40</div><div><div class="{price_class}">{price}</div></div>'
        f'<div class="{time_class}">{time} GMT+5:30 · DEMO · <a href="/terms">Terms</a></div></body></html>'
    )


def make_channel_response(*playlist_ids):
    return json.dumps(
        {
            "items": [
                {"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}
                for playlist_id in playlist_ids
            ]
        }
    )


def make_playlist_response(video_ids, next_page_token=None):
    items = [
        {"snippet": {"resourceId": {"videoId": video_id}}} for video_id in video_ids
    ]
    return json.dumps({"nextPageToken": next_page_token, "items": items})


def make_video_item(
    video_id,
    title="A title",
    views="10",
    published="2025-01-02T18:00:00Z",
    duration="PT1M",
    **overrides,
):
    item = {
        "id": video_id,
        "snippet": {
            "title": title,
            "publishedAt": published,
            "categoryId": "22",
            "tags": ["talk", "it's"],
        },
        "contentDetails": {"duration": duration},
        "statistics": {"viewCount": views},
    }
    return item | overrides


def make_video_response(*items):
    return json.dumps({"items": list(items)}, indent=1)


def make_snapshot_csv(records, line_terminator="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [CSV_HEADERS.values(), *records]
    )
    return buffer.getvalue()
