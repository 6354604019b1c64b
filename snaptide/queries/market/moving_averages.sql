WITH nearby AS (
    SELECT symbol, m.minute_start, m.close, p.close AS other,
           date_diff('minute', p.minute_start, m.minute_start) AS age
    FROM ${stream_minute_bars} m JOIN ${stream_minute_bars} p USING (symbol)
    WHERE p.minute_start::DATE = m.minute_start::DATE AND age BETWEEN 0 AND 20
)
SELECT symbol, minute_start, close, avg(other) FILTER (age < 5) AS mean_5,
       avg(other) FILTER (age < 20) AS mean_20, max(other) FILTER (age > 0) AS prior_high,
       min(other) FILTER (age > 0) AS prior_low,
       CASE WHEN close > prior_high THEN 'up' WHEN close < prior_low THEN 'down' END AS breakout
FROM nearby
GROUP BY symbol, minute_start, close
