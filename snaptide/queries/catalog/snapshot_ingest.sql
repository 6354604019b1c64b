SELECT channel_id, extraction_date, title, publish_date,
       duration AS duration_in_seconds, view_counts AS view_count, like_counts AS like_count
FROM ${csv_daily_overwrite}
