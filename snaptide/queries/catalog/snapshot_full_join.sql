WITH titles AS (FROM ${dedupe_earliest} JOIN ${replay_order} USING (channel_id, extraction_date))
SELECT coalesce(a.channel_id, b.channel_id) AS channel_id,
       coalesce(a.extraction_date, b.next_date) AS run_date,
       coalesce(a.title, b.title) AS title,
       CASE WHEN b.channel_id IS NULL THEN 'new'
            WHEN a.channel_id IS NULL THEN 'vanished'
            ELSE 'continuing' END AS status,
       coalesce(a.previous_date, b.extraction_date) AS previous_date
FROM titles a
FULL JOIN (FROM titles WHERE next_date IS NOT NULL) b
    ON a.channel_id = b.channel_id AND a.extraction_date = b.next_date AND a.title = b.title
