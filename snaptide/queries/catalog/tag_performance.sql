WITH tagged AS (
    SELECT DISTINCT channel_id, title, view_counts, trim(lower(quoted[2:-2]), ' ') AS tag
    FROM (SELECT *, unnest(regexp_extract_all(tags, '''[^'']*''|"[^"]*"')) AS quoted FROM ${_latest_readings})
    WHERE tag <> ''
), partners AS (
    SELECT a.tag, b.tag AS partner, count(*) AS shared
    FROM tagged a JOIN tagged b USING (channel_id, title)
    WHERE a.tag <> b.tag
    GROUP BY a.tag, b.tag
    QUALIFY row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag) = 1
)
SELECT tag, count(*) AS titles, count(DISTINCT channel_id) AS channels,
       coalesce(sum(view_counts), 0)::BIGINT AS total_views, partner, coalesce(shared, 0) AS partner_titles
FROM tagged LEFT JOIN partners USING (tag)
GROUP BY ALL
