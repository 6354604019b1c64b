SELECT file_path, c.symbol, c.expiry, spot_time, spot, if(spot IS NULL, NULL, strike) AS atm_strike,
       if(spot IS NULL, NULL, c.last_price + p.last_price) AS straddle, straddle / spot AS implied_move
FROM ${option_quote_table} c
JOIN ${option_quote_table} p USING (file_path, strike)
LEFT JOIN ${_spots} USING (file_path)
WHERE c.side = 'call' AND p.side = 'put'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY abs(strike - spot), strike) = 1
