SELECT r.extraction_date, r.category,
       row_number() OVER (
           PARTITION BY r.extraction_date, r.category ORDER BY p.view_counts - r.view_counts, channel_id, title
       ) AS place,
       channel_id, title, r.view_counts - p.view_counts AS view_gain, r.view_counts
FROM ${_readings} r JOIN ${_readings} p USING (channel_id, title)
WHERE p.extraction_date = r.extraction_date - 1 AND p.view_counts > 0 AND r.view_counts > p.view_counts
QUALIFY place <= 10
