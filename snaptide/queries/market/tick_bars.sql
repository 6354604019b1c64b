SELECT symbol, bar_minutes,
       time_bucket(to_minutes(bar_minutes), datetime, trade_date + TIME '09:15:00') AS bar_start,
       first(value ORDER BY datetime, value) AS open, max(value) AS high, min(value) AS low,
       last(value ORDER BY datetime, value) AS close, count(*) AS tick_count
FROM (SELECT *, unnest([5, 15, 60]) AS bar_minutes FROM ${_session_ticks})
GROUP BY ALL
