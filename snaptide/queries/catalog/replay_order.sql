SELECT *, row_number() OVER days AS run_no, lag(extraction_date) OVER days AS previous_date,
       lead(extraction_date) OVER days AS next_date
FROM (SELECT DISTINCT channel_id, extraction_date FROM ${_dated_rows})
WINDOW days AS (PARTITION BY channel_id ORDER BY extraction_date)
