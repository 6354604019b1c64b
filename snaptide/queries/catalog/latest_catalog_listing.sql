WITH newest AS (
    FROM ${cumulative_backfill} QUALIFY run_date = max(run_date) OVER (PARTITION BY channel_id)
)
SELECT n.channel_id,
       row_number() OVER (
           PARTITION BY n.channel_id ORDER BY n.extraction_date IS NULL, d.publish_date, n.title
       ) AS list_no,
       n.* EXCLUDE (channel_id)
FROM newest n
LEFT JOIN ${dedupe_earliest} d
    ON d.channel_id = n.channel_id AND d.extraction_date = n.extraction_date
    AND d.title IS NOT DISTINCT FROM n.title
