WITH filled AS (
    SELECT channel_id, title, extraction_date, last_value(duration IGNORE NULLS) OVER days AS duration,
           last_value(tags IGNORE NULLS) OVER days AS tags,
           last_value(category IGNORE NULLS) OVER days AS category
    FROM ${_readings}
    WINDOW days AS (PARTITION BY channel_id, title ORDER BY extraction_date)
), edits AS (
    FROM filled
    WINDOW days AS (PARTITION BY channel_id, title ORDER BY extraction_date)
    QUALIFY row_number() OVER days = 1
         OR duration IS DISTINCT FROM lag(duration) OVER days
         OR tags IS DISTINCT FROM lag(tags) OVER days
         OR category IS DISTINCT FROM lag(category) OVER days
)
SELECT channel_id, title, row_number() OVER days AS version_no, extraction_date AS valid_from,
       lead(extraction_date) OVER days AS valid_to, duration, tags, category
FROM edits
WINDOW days AS (PARTITION BY channel_id, title ORDER BY extraction_date)
