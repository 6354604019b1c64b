SELECT guest_name, count(*) AS episodes, count(DISTINCT channel_id) AS channels,
       coalesce(sum(view_counts), 0)::BIGINT AS total_views,
       coalesce(sum(like_counts), 0)::BIGINT AS total_likes,
       total_likes / nullif(total_views, 0) AS like_rate,
       first(title ORDER BY coalesce(view_counts, 0) DESC, title) AS top_title,
       rank() OVER (ORDER BY total_views DESC) AS place
FROM ${_latest_readings} JOIN ${_labels} USING (title)
WHERE guest_name NOT IN ('-', '')
GROUP BY guest_name
