SELECT symbol, file_name, line,
       CASE WHEN len(f) = 2 AND strftime(TRY_CAST(f[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[1]
            THEN f[1]::TIMESTAMP END AS datetime,
       CASE WHEN len(f) = 2 AND f[2] SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'
                 AND isfinite(TRY_CAST(f[2] AS DOUBLE))
            THEN f[2]::DOUBLE END AS value
FROM (SELECT *, string_split(line, ',') AS f FROM tick_lines)
WHERE line NOT IN ('', 'datetime,value')
