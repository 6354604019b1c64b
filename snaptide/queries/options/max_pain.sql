WITH latest AS (
    SELECT *, timezone('Asia/Kolkata', modified_at)::DATE AS download_date
    FROM ${option_quote_table}
    QUALIFY rank() OVER (
        PARTITION BY symbol, expiry, download_date ORDER BY modified_at DESC, file_path DESC
    ) = 1
), payouts AS (
    SELECT s.symbol, s.expiry, s.download_date, file_path, s.strike AS pain_strike,
           sum(coalesce(k.open_interest, 0) * greatest(if(k.side = 'call', 1, -1) * (s.strike - k.strike), 0))
               AS payout
    FROM latest s JOIN latest k USING (file_path)
    WHERE s.side = 'call'
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY file_path) AS strikes
FROM payouts
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY payout, pain_strike) = 1
