SELECT * EXCLUDE (repaired)
FROM ${_rebuilt} r
WHERE repaired
  AND run_date >= (SELECT min(f.extraction_date) FROM ${partition_replace} f WHERE f.channel_id = r.channel_id)
