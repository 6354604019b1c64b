SELECT channel_id, title, publish_date, extraction_date
FROM ${latest_catalog_listing}
ORDER BY channel_id, list_no
