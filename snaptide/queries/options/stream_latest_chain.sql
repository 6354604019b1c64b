SELECT symbol, expiry, strike, side, last_price, open_interest, volume, modified_at, file_path
FROM ${option_quote_table}
QUALIFY row_number() OVER (
    PARTITION BY symbol, expiry, strike, side ORDER BY modified_at DESC, file_path DESC
) = 1
