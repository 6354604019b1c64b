SELECT symbol, minute_start, first(value ORDER BY datetime, value) AS open, max(value) AS high,
       min(value) AS low, last(value ORDER BY datetime, value) AS close, sum(copies)::BIGINT AS row_count
FROM ${_session_ticks}
GROUP BY ALL
