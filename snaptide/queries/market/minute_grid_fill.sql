WITH grid AS (
    SELECT symbol, trade_date, trade_date + to_minutes(555 + slot) AS grid_time
    FROM (SELECT DISTINCT symbol, trade_date FROM ${_session_ticks}), range(376) slots(slot)
)
SELECT g.symbol, grid_time, value, date_sub('second', datetime, grid_time) AS age_seconds,
       coalesce(age_seconds >= 60, false) AS carried
FROM grid g
ASOF LEFT JOIN (SELECT symbol, trade_date, datetime, max(value) AS value FROM ${_session_ticks} GROUP BY ALL) t
    ON t.symbol = g.symbol AND t.trade_date = g.trade_date AND t.datetime <= g.grid_time
