SELECT playlist_id, fetched_at, video_id, title, view_count, like_count
FROM ${_video_items} SEMI JOIN ${_listed} USING (playlist_id, fetched_at, video_id)
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY playlist_id, fetched_at, video_id ORDER BY response_id DESC, item_no DESC
) = 1
