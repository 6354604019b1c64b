WITH arriving AS (
    SELECT c.*, concat(extraction_date, ':', view_counts, ':', like_counts) AS entry
    FROM ${typed_casts} c JOIN ${dedupe_earliest} d USING (channel_id, extraction_date)
    WHERE extraction_date = DATE '2025-01-06' AND c.title IS NOT DISTINCT FROM d.title
), stored AS (
    SELECT s.*, [concat(e.extraction_date, ':', e.view_count, ':', e.like_count) FOR e IN video_stats] AS entries
    FROM catalog_state s JOIN ${previous_snapshot_date} USING (channel_id)
    WHERE extraction_date = previous_date AND channel_id IN (SELECT channel_id FROM arriving)
)
SELECT ifnull(s.channel_id, a.channel_id) AS channel_id, DATE '2025-01-06' AS run_date, l.title,
       if(s.title IS NULL, l.guest_name, s.guest_name) AS guest_name,
       ifnull(s.publish_date, a.publish_date) AS publish_date,
       ifnull(s.duration_in_seconds, a.duration_in_seconds) AS duration_in_seconds,
       if(s.title IS NULL, l.main_episode, s.main_episode) AS main_episode,
       if(s.title IS NULL, l.mma_episode, s.mma_episode) AS mma_episode,
       if(s.title IS NULL, l.toon_episode, s.toon_episode) AS toon_episode,
       a.extraction_date,
       array_to_string(list_append(ifnull(entries, []), ifnull(entry, '::')), '|') AS history
FROM stored s
FULL JOIN arriving a ON s.channel_id = a.channel_id AND s.title = a.title
JOIN ${_labels} l ON l.title IS NOT DISTINCT FROM ifnull(s.title, a.title)
