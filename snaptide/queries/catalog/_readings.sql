SELECT *, extraction_date - TRY_CAST(regexp_extract(publish_date, '^\d{4}-\d\d-\d\d') AS DATE) AS age
FROM ${dedupe_earliest}
WHERE title IS NOT NULL
