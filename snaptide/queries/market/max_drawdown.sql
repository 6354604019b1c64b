WITH falls AS (
    SELECT *, row_number() OVER day AS position, max(value) OVER day AS peak, 1 - value / peak AS fall
    FROM ${_session_ticks}
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY datetime, value)
), troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fall DESC, position) = 1
)
SELECT symbol, trade_date, t.fall AS max_drawdown, min(f.datetime) FILTER (f.value = t.peak) AS peak_time,
       t.peak AS peak_value, t.datetime AS trough_time, t.value AS trough_value,
       min(f.datetime) FILTER (t.fall > 0 AND f.position > t.position AND f.value >= t.peak) AS recovery_time
FROM troughs t JOIN falls f USING (symbol, trade_date)
GROUP BY ALL
