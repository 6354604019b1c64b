SELECT * FROM (
    SELECT *, TRY_CAST(regexp_extract(file_name, '_(\d{4}-\d\d-\d\d)\.[^_]*$', 1) AS DATE) AS extraction_date
    FROM snapshot_rows
)
WHERE extraction_date IS NOT NULL
