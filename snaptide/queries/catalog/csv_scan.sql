SELECT nullif(channel_id, '') AS channel_id, * EXCLUDE (channel_id, extraction_date), extraction_date
FROM ${snapshot_csv_publish}
