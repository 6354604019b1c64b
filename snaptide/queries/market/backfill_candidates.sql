WITH minutes AS (
    SELECT DISTINCT symbol, file_name, date_trunc('minute', datetime) AS minute_start
    FROM ${drop_invalid_ticks}
    WHERE value > 0 AND datetime::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00'
      AND isodow(datetime) <= 5 AND datetime::DATE NOT IN (SELECT holiday_date FROM market_holidays)
)
SELECT symbol, file_name, count(*) AS file_minutes, count(*) - count(close) AS new_minutes,
       min(minute_start) FILTER (close IS NULL) AS first_new_minute,
       max(minute_start) FILTER (close IS NULL) AS last_new_minute
FROM minutes LEFT JOIN ${stream_minute_bars} USING (symbol, minute_start)
GROUP BY ALL
HAVING new_minutes > 0
