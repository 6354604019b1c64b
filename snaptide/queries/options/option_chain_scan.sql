WITH split AS (
    SELECT *, [
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)
        ]
        FOR text IN [header, line]
    ] AS cells
    FROM ${_chain_lines}
)
SELECT file_path, line_no, column_no, symbol, expiry, cells[1][column_no] AS column_name,
       nullif(cells[2][column_no], '') AS cell
FROM (SELECT *, generate_subscripts(cells[1], 1) AS column_no FROM split)
