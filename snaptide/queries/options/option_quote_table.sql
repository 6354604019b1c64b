WITH numbers AS (
    SELECT file_path, line_no, column_name, replace(cell, ',', '') AS digits,
           CASE WHEN digits SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' THEN digits::DOUBLE END AS amount,
           CASE WHEN digits SIMILAR TO '[+-]?\d+' THEN TRY_CAST(digits AS BIGINT) END AS whole
    FROM ${option_chain_scan}
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_path, line_no, column_name)
), strikes AS (
    SELECT file_path, amount AS strike, min(line_no) AS line_no, unnest(['call', 'put']) AS side
    FROM numbers
    WHERE column_name = 'strike' AND amount > 0
    GROUP BY file_path, amount
)
SELECT file_path, strike, side, symbol, expiry, modified_at,
       max(amount) FILTER (column_name = side || '_ltp') AS last_price,
       max(whole) FILTER (column_name = side || '_oi') AS open_interest,
       max(whole) FILTER (column_name = side || '_volume') AS volume
FROM strikes JOIN numbers USING (file_path, line_no) JOIN ${_downloads} USING (file_path)
GROUP BY ALL
