SELECT file_path, channel_id, extraction_date, len(f.records) AS records,
       CASE WHEN content <> '' AND NOT has_header THEN 'wrong_header'
            WHEN len(f.records) = 0 THEN 'no_records'
            WHEN extraction_date IS NULL THEN 'undated' END AS fault
FROM ${_split_files} f
