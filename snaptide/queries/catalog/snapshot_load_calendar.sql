WITH loads AS (
    SELECT channel_id, extraction_date AS load_date, count(*) AS n, count(DISTINCT title) AS titles,
           row_number() OVER (PARTITION BY channel_id ORDER BY extraction_date) AS replay_no
    FROM ${_dated_rows}
    GROUP BY channel_id, extraction_date
), days AS (
    SELECT channel_id,
           unnest(generate_series(min(load_date), (SELECT max(load_date) FROM loads), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM loads
    GROUP BY channel_id
)
SELECT channel_id, load_date, coalesce(n, 0) AS row_count, coalesce(titles, 0) AS title_count,
       n IS NULL AS missed, replay_no,
       coalesce(
           (SELECT max(e.load_date) FROM loads e WHERE e.channel_id = d.channel_id AND e.load_date < d.load_date),
           load_date - 1
       ) AS previous_date
FROM days d LEFT JOIN loads USING (channel_id, load_date)
