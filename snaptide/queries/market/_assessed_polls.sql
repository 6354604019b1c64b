SELECT *, CASE WHEN NOT is_scheduled THEN 'off_schedule'
               WHEN is_holiday THEN 'holiday'
               WHEN NOT is_open THEN 'outside_hours'
               WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
               WHEN price_text IS NULL OR time_text IS NULL THEN 'element_missing'
               WHEN value IS NULL OR datetime IS NULL THEN 'parse_error'
               WHEN datetime::DATE < poll_date THEN 'stale'
               ELSE 'accepted' END AS outcome
FROM ${_polls} JOIN ${quote_html_extract} USING (poll_id)
