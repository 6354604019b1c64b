SELECT channel_id, run_date, count(*) AS row_count, count(title) - count(DISTINCT title) AS surplus_rows,
       count(*) - count(title) AS null_titles, count(*) - count(extraction_date) AS vanished_rows,
       count(*) FILTER (size = 0) AS no_history,
       count(*) FILTER (len([i FOR i IN range(1, len(days)) IF days[i] >= days[i + 1]]) > 0)
           AS unordered_history,
       count(*) FILTER (size > 0 AND video_stats[-1].extraction_date IS DISTINCT FROM extraction_date)
           AS wrong_tail,
       surplus_rows + no_history + unordered_history + wrong_tail = 0 AS healthy
FROM (
    SELECT *, coalesce(len(video_stats), 0) AS size,
           [e.extraction_date FOR e IN video_stats IF e.extraction_date IS NOT NULL] AS days
    FROM catalog_state
)
GROUP BY channel_id, run_date
