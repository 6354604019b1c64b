WITH counts AS (
    SELECT symbol, file_name, count(*) AS lines,
           count(*) FILTER (datetime IS NOT NULL AND value IS NOT NULL) AS good
    FROM ${_local_rows}
    GROUP BY ALL
)
SELECT symbol, file_name, present IS NOT NULL AS found, coalesce(good, 0) AS loaded_rows,
       coalesce(lines - good, 0) AS rejected_rows
FROM (FROM (SELECT DISTINCT symbol FROM tick_lines), ${_listed_files})
LEFT JOIN (SELECT DISTINCT symbol, file_name, true AS present FROM tick_lines) USING (symbol, file_name)
LEFT JOIN counts USING (symbol, file_name)
