SELECT channel_id, extraction_date, title, publish_date, duration_in_seconds, view_count, like_count
FROM ${select_rename}
WHERE extraction_date = DATE '2025-01-06'
