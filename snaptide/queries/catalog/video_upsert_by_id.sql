SELECT video_id, playlist_id, title, first_value(title) OVER oldest_first AS first_title,
       duration_in_seconds, view_count, like_count,
       timezone('Asia/Kolkata', first_value(fetched_at) OVER oldest_first)::DATE AS first_seen,
       timezone('Asia/Kolkata', fetched_at)::DATE AS last_seen
FROM ${_video_items}
WHERE is_valid AND video_id IS NOT NULL
WINDOW oldest_first AS (PARTITION BY video_id ORDER BY fetched_at, response_id, item_no)
QUALIFY lead(item_no) OVER oldest_first IS NULL
