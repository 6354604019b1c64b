WITH weighted AS (
    SELECT *, epoch(lead(datetime) OVER day - datetime) AS weight
    FROM ${_session_ticks}
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY datetime, value)
), days AS (
    SELECT symbol, trade_date, first(value ORDER BY datetime, value) AS open, max(value) AS high,
           min(value) AS low, last(value ORDER BY datetime, value) AS close,
           coalesce(sum(value * weight) / nullif(sum(weight), 0), close) AS time_weighted
    FROM weighted
    GROUP BY symbol, trade_date
)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
       open / previous_close - 1 AS overnight_gap, close / previous_close - 1 AS day_return
FROM days
