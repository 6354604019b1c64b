SELECT channel_id, title, publish_date, duration AS duration_in_seconds, view_counts AS view_count,
       like_counts AS like_count, extraction_date
FROM ${_dated_rows}
