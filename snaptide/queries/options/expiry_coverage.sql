WITH due AS (
    SELECT DISTINCT symbol, download_date AS as_of_date, download_date + days::INT AS due_on
    FROM ${_downloads}, range(21) ahead(days)
    WHERE dayname(due_on) = 'Thursday'
)
SELECT due.symbol, as_of_date, due_on AS expiry, count(file_path) > 0 AS found, count(file_path) AS csv_files,
       count(*) FILTER (download_date = as_of_date) AS fresh_files, min(file_path) AS first_file
FROM due
LEFT JOIN (FROM ${_downloads} WHERE is_chain AND content <> '') f
    ON f.symbol = due.symbol AND f.expiry = due_on AND download_date <= as_of_date
GROUP BY ALL
