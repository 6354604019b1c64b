SELECT file_path, strike, side, symbol, expiry, last_price - lag(last_price) OVER downloads AS price_change,
       open_interest - lag(open_interest) OVER downloads AS oi_change,
       (epoch_us(modified_at) - epoch_us(lag(modified_at) OVER downloads)) // 1000000 AS seconds_between,
       CASE WHEN price_change > 0 AND oi_change > 0 THEN 'long_buildup'
            WHEN price_change < 0 AND oi_change < 0 THEN 'long_unwinding'
            WHEN price_change < 0 AND oi_change > 0 THEN 'short_buildup'
            WHEN price_change > 0 AND oi_change < 0 THEN 'short_covering'
            ELSE 'flat' END AS position_move
FROM ${option_quote_table}
WHERE last_price IS NOT NULL AND open_interest IS NOT NULL
WINDOW downloads AS (PARTITION BY symbol, expiry, strike, side ORDER BY modified_at, file_path)
QUALIFY price_change IS NOT NULL
