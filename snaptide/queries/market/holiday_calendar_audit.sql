WITH days AS (
    SELECT trade_date,
           isodow(trade_date) <= 5 AND trade_date NOT IN (SELECT holiday_date FROM market_holidays)
               AS is_trading_day,
           count(*) AS symbols, count(*) FILTER (low < high) AS moving_symbols
    FROM ${daily_returns}
    GROUP BY trade_date
)
SELECT *, CASE WHEN NOT is_trading_day AND moving_symbols > symbols / 2 THEN 'traded_while_closed'
               WHEN is_trading_day AND moving_symbols = 0 THEN 'still_while_open'
               ELSE 'as_listed' END AS finding
FROM days
