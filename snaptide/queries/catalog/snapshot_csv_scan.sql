WITH fields AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS f
    FROM (SELECT file_path, channel_id, extraction_date, unnest(records) AS record FROM ${_split_files})
)
SELECT file_path, channel_id, extraction_date, f[1] AS title, f[2] AS publish_date,
       CASE WHEN f[3] SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' THEN f[3]::DOUBLE END AS duration,
       f[4] AS tags, f[5] AS category,
       CASE WHEN f[6] SIMILAR TO '[+-]?\d+' THEN TRY_CAST(f[6] AS BIGINT) END AS view_counts,
       CASE WHEN f[7] SIMILAR TO '[+-]?\d+' THEN TRY_CAST(f[7] AS BIGINT) END AS like_counts
FROM fields
