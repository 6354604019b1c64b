SELECT ['channel_type', 'channel', 'type', 'total'][grouping(channel_id, episode_type) + 1] AS grain,
       channel_id, episode_type, count(*) AS titles, coalesce(sum(view_counts), 0)::BIGINT AS total_views,
       coalesce(sum(like_counts), 0)::BIGINT AS total_likes, median(view_counts) AS median_views,
       avg(duration) FILTER (isfinite(duration) AND duration > 0) AS mean_duration
FROM (
    SELECT *, CASE WHEN main_episode THEN 'main' WHEN mma_episode THEN 'mma' WHEN toon_episode THEN 'toon'
                   ELSE 'other' END AS episode_type
    FROM ${_latest_readings} JOIN ${_labels} USING (title)
)
GROUP BY CUBE (channel_id, episode_type)
HAVING count(*) > 0
