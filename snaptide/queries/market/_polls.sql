SELECT *, timezone('Asia/Kolkata', fetched_at) AS polled_at, polled_at::DATE AS poll_date,
       isodow(polled_at) <= 5 AND hour(polled_at) BETWEEN 9 AND 15 AS is_scheduled,
       poll_date IN (SELECT holiday_date FROM market_holidays) AS is_holiday,
       polled_at::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00' AS is_open
FROM quote_pages
