SELECT 'tick_data_' || day::DATE || '.csv' AS file_name
FROM generate_series(DATE '2025-02-03', DATE '2025-02-13', INTERVAL 1 DAY) days(day)
WHERE isodow(day) <= 5
