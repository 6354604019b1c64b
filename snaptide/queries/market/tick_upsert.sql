SELECT symbol, datetime, coalesce(incoming, stored) AS value,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN stored <> incoming THEN 'updated' ELSE 'unchanged' END
           AS action
FROM (SELECT symbol, datetime, max(value) AS stored FROM ticks WHERE isfinite(value) GROUP BY ALL)
FULL JOIN (SELECT symbol, datetime, max(value) AS incoming FROM ${drop_invalid_ticks} GROUP BY ALL)
    USING (symbol, datetime)
