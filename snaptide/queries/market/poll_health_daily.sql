SELECT symbol, poll_date, count(*) AS polls, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'element_missing') AS element_missing,
       count(*) FILTER (outcome = 'parse_error') AS parse_errors, count(*) FILTER (outcome = 'stale') AS stale,
       accepted / polls AS success_rate, count(*) FILTER (delay < 0) AS future_quotes,
       median(delay) FILTER (delay >= 0) AS median_delay, max(delay) FILTER (delay >= 0) AS max_delay
FROM (
    SELECT *, if(outcome = 'accepted', date_diff('second', datetime, polled_at), NULL) AS delay
    FROM ${_assessed_polls}
)
WHERE outcome NOT IN ('off_schedule', 'holiday', 'outside_hours')
GROUP BY symbol, poll_date
