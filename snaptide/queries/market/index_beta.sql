SELECT s.symbol, count(*) AS pairs,
       if(count(DISTINCT m.log_return) > 1, regr_slope(s.log_return, m.log_return), NULL) AS beta,
       if(least(count(DISTINCT m.log_return), count(DISTINCT s.log_return)) > 1,
          corr(s.log_return, m.log_return), NULL) AS correlation
FROM ${_minute_returns} s JOIN ${_minute_returns} m USING (minute_start)
WHERE m.symbol = 'IXMAIN' AND s.symbol <> 'IXMAIN'
GROUP BY ALL
HAVING count(*) >= 30
