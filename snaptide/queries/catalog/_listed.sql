SELECT response_id, generate_subscripts(items, 1) AS item_no, playlist_id, fetched_at,
       timezone('Asia/Kolkata', fetched_at)::DATE AS capture_date,
       unnest(items) ->> '$.snippet.resourceId.videoId' AS video_id, next_token IS NULL AS is_last
FROM ${_pages}
WHERE readable
