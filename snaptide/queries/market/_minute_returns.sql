SELECT symbol, m.minute_start, ln(m.close / p.close) AS log_return
FROM ${stream_minute_bars} m JOIN ${stream_minute_bars} p USING (symbol)
WHERE p.minute_start = m.minute_start - INTERVAL 1 MINUTE AND abs(log_return) <= 0.05
