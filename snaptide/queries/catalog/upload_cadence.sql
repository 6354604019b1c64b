WITH uploads AS (
    SELECT DISTINCT channel_id, try_strptime(publish_date, '%Y-%m-%dT%H:%M:%SZ') AS published
    FROM snapshot_rows
    WHERE strftime(published, '%Y-%m-%dT%H:%M:%SZ') = publish_date
), gaps AS (
    SELECT *, date_trunc('month', published)::DATE AS publish_month,
           epoch(published - lag(published) OVER (PARTITION BY channel_id ORDER BY published)) / 3600 AS gap,
           count(*) OVER (PARTITION BY channel_id, publish_month, isodow(published)) AS same_weekday
    FROM uploads
)
SELECT channel_id, publish_month, count(*) AS uploads, count(DISTINCT published::DATE) AS active_days,
       avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours,
       first(isodow(published) ORDER BY same_weekday DESC, isodow(published)) AS top_weekday
FROM gaps
GROUP BY ALL
