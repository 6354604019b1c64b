WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, datetime::DATE ORDER BY datetime, value) AS position
    FROM ticks
    WHERE isfinite(value) AND value > 0
), runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY symbol, datetime::DATE, value ORDER BY position) AS run
    FROM numbered
)
SELECT symbol, min(datetime) AS run_start, value, max(datetime) AS run_end, count(*) AS row_count,
       count(DISTINCT datetime) AS distinct_times
FROM runs
GROUP BY symbol, datetime::DATE, value, run
HAVING count(*) >= 5
