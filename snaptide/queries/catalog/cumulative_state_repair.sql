WITH merged AS (
    SELECT * EXCLUDE (video_stats), count(*) AS copies, flatten(list(video_stats)) AS entries
    FROM catalog_state
    GROUP BY ALL
), chosen AS (
    SELECT *,
        (
            SELECT string_agg(concat(e.extraction_date, ':', e.view_count, ':', e.like_count), '|' ORDER BY e)
            FROM (
                SELECT DISTINCT ON (e.extraction_date) e
                FROM unnest(entries) AS t(e)
                WHERE e.extraction_date IS NOT NULL
                ORDER BY e.view_count DESC NULLS LAST, e.like_count DESC NULLS LAST
            )
        ) AS own,
        (
            SELECT string_agg(concat(stat_date, ':', view_count, ':', like_count), '|' ORDER BY stat_date)
            FROM ${history_unnest} h
            WHERE h.channel_id = m.channel_id AND h.title = m.title AND stat_date <= m.run_date
        ) AS borrowed
    FROM merged m
)
SELECT channel_id, run_date, title, guest_name, publish_date, duration_in_seconds, main_episode, mma_episode,
       toon_episode, extraction_date, coalesce(own, borrowed) || if(extraction_date IS NULL, '|::', '') AS history,
       copies, own IS NULL AND borrowed IS NOT NULL AS restored
FROM chosen
