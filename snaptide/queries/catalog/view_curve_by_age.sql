SELECT category, age AS age_days, count(*) AS titles, quantile_cont(view_counts, 0.25) AS p25_views,
       quantile_cont(view_counts, 0.5) AS median_views, quantile_cont(view_counts, 0.75) AS p75_views,
       coalesce(sum(like_counts), 0) / sum(view_counts) AS like_rate
FROM ${_readings}
WHERE view_counts > 0 AND age BETWEEN 0 AND 30
GROUP BY ALL
