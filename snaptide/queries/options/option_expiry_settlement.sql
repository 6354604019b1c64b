WITH calendar AS (
    SELECT expiry, max(day) AS settlement_date
    FROM (
        SELECT expiry, expiry - unnest(range(3 * (SELECT count(*) + 1 FROM market_holidays)))::INT AS day
        FROM (SELECT DISTINCT expiry FROM ${option_quote_table})
    )
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
    GROUP BY expiry
), daily AS (
    SELECT *, timezone('Asia/Kolkata', modified_at)::DATE AS download_date
    FROM ${option_quote_table} JOIN calendar USING (expiry)
    WHERE last_price > 0 AND timezone('Asia/Kolkata', modified_at) <= settlement_date + TIME '15:30:00'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, expiry, strike, side, download_date ORDER BY modified_at DESC, file_path DESC
    ) = 1
), closes AS (
    SELECT symbol, trade_date AS settlement_date, close AS settlement FROM ${daily_returns}
)
SELECT symbol, expiry, strike, side, download_date, last_price, settlement_date, settlement,
       CASE WHEN settlement IS NOT NULL
           THEN greatest(if(side = 'call', settlement - strike, strike - settlement), 0)
       END AS payoff,
       payoff / last_price AS payoff_ratio
FROM daily LEFT JOIN closes USING (symbol, settlement_date)
