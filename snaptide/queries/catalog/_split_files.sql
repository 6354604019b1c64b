SELECT file_path, content, split_part(file_path, '/', 2) AS channel_id,
       TRY_CAST(regexp_extract(file_path, '_(\d{4}-\d\d-\d\d)\.[^_/]*$', 1) AS DATE) AS extraction_date,
       regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS written,
       written[1] IS NOT DISTINCT FROM 'Title,Publish Date,Duration,Tags,Category,View Counts,Like Counts'
           AS has_header,
       if(has_header, written[2:], []) AS records
FROM snapshot_files
WHERE file_path SIMILAR TO 'snapshots/[^/]+/[^/]+'
