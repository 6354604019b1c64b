SELECT channel_id, title, e.extraction_date AS stat_date, e.view_count, e.like_count,
       count(*) OVER (PARTITION BY channel_id, title, e.extraction_date) AS stored_copies
FROM (SELECT channel_id, title, run_date, unnest(video_stats) AS e FROM catalog_state)
WHERE title IS NOT NULL AND e.extraction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id, title, e.extraction_date
    ORDER BY run_date DESC, e.view_count DESC, e.like_count DESC
) = 1
