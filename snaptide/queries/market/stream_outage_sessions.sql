WITH failures AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS pause
    FROM quote_pages
    WHERE status_code IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (epoch(pause) >= 180) OVER (PARTITION BY symbol ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT symbol, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failed_polls,
       count(*) - count(status_code) AS timeouts, count(*) FILTER (status_code = 429) AS throttled
FROM numbered
GROUP BY symbol, outage
