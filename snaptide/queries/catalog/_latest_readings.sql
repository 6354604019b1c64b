SELECT * FROM ${_readings}
QUALIFY extraction_date = max(extraction_date) OVER (PARTITION BY channel_id, title)
