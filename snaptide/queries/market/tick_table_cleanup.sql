SELECT symbol, datetime, value, count(*) AS copies,
       CASE WHEN NOT (isfinite(value) AND value > 0) THEN 'bad_value'
            WHEN isodow(datetime) > 5 THEN 'weekend'
            WHEN datetime::DATE IN (SELECT holiday_date FROM market_holidays) THEN 'holiday'
            WHEN datetime::TIME NOT BETWEEN TIME '09:15:00' AND TIME '15:30:00' THEN 'outside_hours'
            WHEN value < max(value) FILTER (isfinite(value)) OVER (PARTITION BY symbol, datetime) THEN 'conflict'
            ELSE 'kept' END AS verdict
FROM ticks
GROUP BY symbol, datetime, value
