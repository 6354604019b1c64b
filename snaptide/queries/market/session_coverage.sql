WITH minutes AS (
    SELECT symbol, day::DATE AS trade_date, day + to_minutes(555 + slot) AS minute_start
    FROM (SELECT DISTINCT symbol FROM ticks),
         generate_series(DATE '2024-12-30', DATE '2025-02-14', INTERVAL 1 DAY) days(day),
         range(376) slots(slot)
    WHERE isodow(day) <= 5 AND day::DATE NOT IN (SELECT holiday_date FROM market_holidays)
), marked AS (
    SELECT *, count(close) OVER (PARTITION BY symbol, trade_date ORDER BY minute_start) AS covered
    FROM minutes LEFT JOIN ${stream_minute_bars} USING (symbol, minute_start)
), stretches AS (
    SELECT symbol, trade_date, covered, count(*) - count(close) AS gap FROM marked GROUP BY ALL
)
SELECT symbol, trade_date, max(covered) AS minutes_covered, max(covered) / 376 AS coverage,
       count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM stretches
GROUP BY ALL
