WITH sides AS (
    SELECT file_path, symbol, expiry, modified_at, side, coalesce(sum(open_interest), 0)::BIGINT AS held,
           coalesce(sum(volume), 0) AS traded,
           first(strike ORDER BY open_interest DESC, strike) FILTER (open_interest > 0) AS top_strike
    FROM ${option_quote_table}
    GROUP BY ALL
)
SELECT file_path, c.symbol, c.expiry, c.modified_at, c.held AS call_oi, p.held AS put_oi,
       p.held / nullif(c.held, 0) AS oi_ratio, p.traded / nullif(c.traded, 0) AS volume_ratio,
       c.top_strike AS top_call_strike, p.top_strike AS top_put_strike
FROM sides c JOIN sides p USING (file_path)
WHERE c.side = 'call' AND p.side = 'put'
