SELECT poll_id, p.symbol, t.value IS NOT NULL AS loaded, t.datetime, t.value AS index_value,
       CASE WHEN outcome <> 'accepted' THEN outcome WHEN NOT loaded THEN 'zero_value' END AS failure
FROM ${poll_outcome} p LEFT JOIN ${tick_ingest} t USING (poll_id)
WHERE outcome <> 'off_schedule'
