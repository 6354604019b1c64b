SELECT channel_id, playlist_id, fetched_at, video_id, title, view_count, like_count
FROM ${_captures} JOIN ${_matched_items} USING (playlist_id, fetched_at)
