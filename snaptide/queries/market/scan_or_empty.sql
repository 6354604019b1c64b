SELECT symbol, file_name, count(a.symbol) AS archived_rows
FROM (SELECT DISTINCT symbol, file_name FROM tick_lines) LEFT JOIN tick_archive a USING (symbol, file_name)
GROUP BY ALL
