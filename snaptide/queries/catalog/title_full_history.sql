SELECT r.channel_id, r.title, min(r.extraction_date) AS first_seen, max(r.extraction_date) AS last_seen,
       count(*) AS days_seen, count(*) - count(p.title) - 1 AS comebacks,
       bool_or(next_date IS NULL) AS still_listed,
       string_agg(
           concat(r.extraction_date, ':', r.view_counts, ':', r.like_counts), '|' ORDER BY r.extraction_date
       ) AS history
FROM ${_readings} r
JOIN ${replay_order} USING (channel_id, extraction_date)
LEFT JOIN ${_readings} p
    ON p.channel_id = r.channel_id AND p.title = r.title AND p.extraction_date = previous_date
GROUP BY ALL
