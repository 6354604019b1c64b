SELECT channel_id, title, extraction_date, view_counts,
       extraction_date - lag(extraction_date) OVER days AS days_between,
       view_counts - lag(view_counts) OVER days AS view_gain,
       like_counts - lag(like_counts) OVER days AS like_gain,
       view_gain / days_between AS views_per_day
FROM ${_readings}
WHERE view_counts > 0
WINDOW days AS (PARTITION BY channel_id, title ORDER BY extraction_date)
