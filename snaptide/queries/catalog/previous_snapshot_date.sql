SELECT channel_id,
       coalesce(max(extraction_date) FILTER (extraction_date < DATE '2025-01-06'), DATE '2025-01-05')
           AS previous_date
FROM (
    SELECT channel_id, extraction_date FROM catalog_state
    UNION ALL
    SELECT channel_id, extraction_date FROM ${_dated_rows} WHERE extraction_date = DATE '2025-01-06'
)
GROUP BY ALL
