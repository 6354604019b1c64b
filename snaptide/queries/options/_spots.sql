SELECT file_path, datetime AS spot_time, value AS spot,
       epoch(expiry + TIME '15:30:00' - local_time) / (365 * 86400) AS years
FROM ${_downloads} JOIN ticks USING (symbol)
WHERE is_chain AND isfinite(value) AND value > 0
  AND datetime BETWEEN local_time - INTERVAL 300 SECONDS AND local_time
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY datetime DESC, value DESC) = 1
