SELECT symbol, datetime, value, datetime::DATE AS trade_date, date_trunc('minute', datetime) AS minute_start,
       count(*) AS copies
FROM ticks
WHERE isfinite(value) AND value > 0 AND datetime::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00'
GROUP BY ALL
