SELECT symbol, minute_start::DATE AS trade_date, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS realized_vol,
       sqrt(375 * avg(log_return * log_return)) AS full_day_vol, max(abs(log_return)) AS largest_move
FROM ${_minute_returns}
GROUP BY ALL
