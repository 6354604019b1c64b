SELECT channel_id, file_name, extraction_date
FROM ${load_counts} LEFT JOIN (SELECT DISTINCT file_name, extraction_date FROM ${_dated_rows}) USING (file_name)
