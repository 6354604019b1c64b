SELECT * EXCLUDE (source_file), true AS from_file FROM ${partition_replace}
UNION ALL BY NAME
SELECT *, false AS from_file
FROM ${select_rename} ANTI JOIN ${partition_replace} USING (channel_id, extraction_date)
