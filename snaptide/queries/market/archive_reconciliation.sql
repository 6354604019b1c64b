WITH here AS (FROM ${drop_invalid_ticks}),
there AS (FROM tick_archive WHERE datetime IS NOT NULL AND value IS NOT NULL),
findings AS (
    SELECT symbol, file_name, 'file' AS kind FROM tick_lines
    UNION ALL SELECT symbol, file_name, 'file' FROM tick_archive
    UNION ALL SELECT symbol, file_name, 'local' FROM here
    UNION ALL SELECT symbol, file_name, 'archived' FROM there
    UNION ALL SELECT symbol, file_name, 'short' FROM (FROM here EXCEPT ALL FROM there)
    UNION ALL SELECT symbol, file_name, 'over' FROM (FROM there EXCEPT ALL FROM here)
    UNION ALL SELECT symbol, file_name, 'unloaded'
    FROM (SELECT DISTINCT * FROM here) ANTI JOIN ticks USING (symbol, datetime, value)
)
SELECT symbol, file_name, count(*) FILTER (kind = 'local') AS local_rows,
       count(*) FILTER (kind = 'archived') AS archived_rows, count(*) FILTER (kind = 'short') AS not_archived,
       count(*) FILTER (kind = 'over') AS over_archived, count(*) FILTER (kind = 'unloaded') AS not_in_table,
       not_archived + over_archived + not_in_table = 0 AS in_sync
FROM findings
GROUP BY symbol, file_name
