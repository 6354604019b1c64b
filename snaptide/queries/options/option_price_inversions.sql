WITH traded AS (FROM ${option_quote_table} WHERE last_price > 0)
SELECT q.file_path, q.symbol, q.expiry, q.side, q.strike, q.last_price, below.strike AS lower_strike,
       below.last_price AS lower_price,
       CASE WHEN if(q.side = 'call', q.last_price > lower_price, q.last_price < lower_price) THEN 'wrong_way'
            WHEN abs(q.last_price - lower_price) > q.strike - lower_strike + 1e-6 THEN 'too_far' END AS fault
FROM traded q
ASOF JOIN traded below ON below.file_path = q.file_path AND below.side = q.side AND below.strike < q.strike
WHERE fault IS NOT NULL
