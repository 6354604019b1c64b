"""Explicit schemas for the input datasets. The library never uses schema inference.

``timestamp`` is an instant; ``timestamp_ntz`` is wall-clock time in the market's time zone.
"""

RESPONSES = "response_id bigint, fetched_at timestamp, request_key string, body string"

PLAYLIST_PAGES = "response_id bigint, fetched_at timestamp, request_key string, page_token string, body string"

WHOLE_FILES = "file_path string, modified_at timestamp, content string"

SNAPSHOT_RECORD = (
    "title string, publish_date string, duration double, tags string, category string, "
    "view_counts bigint, like_counts bigint"
)

SNAPSHOT_ROWS = f"channel_id string, file_name string, {SNAPSHOT_RECORD}"

HISTORY = "array<struct<extraction_date: date, view_count: bigint, like_count: bigint>>"

CUMULATIVE = (
    "channel_id string, title string, guest_name string, publish_date date, duration_in_seconds bigint, "
    "main_episode boolean, mma_episode boolean, toon_episode boolean, extraction_date date, "
    f"video_stats {HISTORY}, run_date date"
)

QUOTE_PAGES = (
    "poll_id bigint, symbol string, fetched_at timestamp, status_code int, html string"
)

TICKS = "symbol string, datetime timestamp_ntz, value double"

TICK_LINES = "symbol string, file_name string, line string"

TICK_FILE_ROWS = "symbol string, file_name string, datetime timestamp_ntz, value double"

GUEST_LABELS = "label_id bigint, channel_id string, title string, guest_name string"

HOLIDAYS = "holiday_date date, holiday_name string"

DATASETS = {
    "channel_responses": RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_responses": RESPONSES,
    "snapshot_rows": SNAPSHOT_ROWS,
    "snapshot_files": WHOLE_FILES,
    "catalog_state": CUMULATIVE,
    "quote_pages": QUOTE_PAGES,
    "ticks": TICKS,
    "tick_lines": TICK_LINES,
    "tick_archive": TICK_FILE_ROWS,
    "option_files": WHOLE_FILES,
    "market_holidays": HOLIDAYS,
    "guest_labels": GUEST_LABELS,
    "redesign_pages": QUOTE_PAGES,
    "thin_option_files": WHOLE_FILES,
}
