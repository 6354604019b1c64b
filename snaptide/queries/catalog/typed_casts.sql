SELECT channel_id, title, extraction_date, d.publish_date AS publish_text,
       TRY_CAST(regexp_extract(d.publish_date, '^\d{4}-\d\d-\d\d') AS DATE) AS publish_date,
       TRY_CAST(round_even(duration, 0) AS BIGINT) AS duration_in_seconds
FROM ${dedupe_earliest} d
