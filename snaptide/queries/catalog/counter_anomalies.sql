WITH rates AS (
    SELECT *, count(views_per_day) OVER before AS known, median(views_per_day) OVER before AS usual
    FROM ${daily_view_gains}
    WINDOW before AS (
        PARTITION BY channel_id, title ORDER BY extraction_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
)
SELECT r.channel_id, r.title, r.extraction_date,
       CASE WHEN own.title IS NULL THEN 'missing'
            WHEN r.view_counts < p.view_counts THEN 'fell'
            WHEN own.known = 3 AND own.usual > 0 AND own.views_per_day > 10 * own.usual THEN 'leap'
       END AS anomaly,
       r.view_counts, p.view_counts AS previous_views
FROM ${_readings} r
LEFT JOIN rates own USING (channel_id, title, extraction_date)
ASOF JOIN rates p ON p.channel_id = r.channel_id AND p.title = r.title AND p.extraction_date < r.extraction_date
WHERE anomaly IS NOT NULL
