WITH returns AS (
    SELECT symbol, trade_date, ln(close / previous_close) AS r
    FROM ${daily_returns}
    WHERE previous_close IS NOT NULL
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_days
    FROM returns a JOIN returns b USING (trade_date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS place,
       peer, correlation, common_days
FROM pairs
QUALIFY place <= 5
