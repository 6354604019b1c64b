SELECT * EXCLUDE (playlist_id, fetched_at, duration_text, tag_count) FROM ${_video_items}
