SELECT sink, symbol, poll_date AS trade_date, datetime, value, count(*) AS copies
FROM (SELECT *, unnest(['csv', 'warehouse', 'archive']) AS sink FROM ${_assessed_polls})
WHERE outcome = 'accepted' AND (sink <> 'warehouse' OR value <> 0)
GROUP BY ALL
