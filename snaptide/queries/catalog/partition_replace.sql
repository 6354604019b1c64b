SELECT channel_id, extraction_date, title, publish_date, duration AS duration_in_seconds,
       view_counts AS view_count, like_counts AS like_count, file_path AS source_file
FROM ${snapshot_csv_scan}
WHERE extraction_date IS NOT NULL
QUALIFY file_path = max(file_path) OVER (PARTITION BY channel_id, extraction_date)
