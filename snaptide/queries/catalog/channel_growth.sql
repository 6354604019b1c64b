WITH seen AS (
    SELECT channel_id, title, extraction_date, coalesce(view_counts, 0) AS views,
           dense_rank() OVER (PARTITION BY channel_id ORDER BY extraction_date) AS run_no
    FROM ${_readings}
), days AS (
    SELECT channel_id, max(extraction_date) AS extraction_date, count(views) AS titles,
           sum(views)::BIGINT AS total_views,
           coalesce(sum(views) FILTER (earlier IS NULL), 0)::BIGINT AS new_views,
           coalesce(sum(views - earlier), 0)::BIGINT AS continuing_gain,
           coalesce(sum(earlier) FILTER (views IS NULL), 0)::BIGINT AS lost_views
    FROM seen
    FULL JOIN (SELECT channel_id, title, run_no + 1 AS run_no, views AS earlier FROM seen)
        USING (channel_id, title, run_no)
    GROUP BY channel_id, run_no
    HAVING count(views) > 0
)
SELECT *, (sum(continuing_gain) OVER (
    PARTITION BY channel_id ORDER BY extraction_date RANGE INTERVAL 6 DAYS PRECEDING
))::BIGINT AS gain_7d
FROM days
