WITH RECURSIVE readable AS (
    SELECT * EXCLUDE (items), count(*) OVER (PARTITION BY playlist_id, fetched_at) AS size
    FROM ${_pages}
    WHERE readable
), links AS (
    SELECT a.response_id AS source, b.response_id AS target, a.size
    FROM readable a JOIN readable b USING (playlist_id, fetched_at)
    WHERE a.next_token = b.page_token
), walks AS (
    SELECT response_id, 1 AS depth FROM readable WHERE page_token IS NULL
    UNION
    SELECT target, depth + 1 FROM walks JOIN links ON response_id = source WHERE depth < size
), depths AS (
    SELECT response_id, min(depth) AS depth, response_id IN (SELECT source FROM links) AS leads_on
    FROM walks
    GROUP BY response_id
)
SELECT playlist_id, fetched_at, count(*) FILTER (p.readable) AS pages, count(depth) AS reached_pages,
       coalesce(max(depth), 0) AS max_depth,
       CASE WHEN count(depth) = 0 THEN 'no_start'
            WHEN bool_or(next_token IS NOT NULL AND NOT leads_on) THEN 'broken'
            WHEN NOT bool_or(depth IS NOT NULL AND next_token IS NULL) THEN 'loop'
            ELSE 'complete' END AS status
FROM ${_pages} p LEFT JOIN depths USING (response_id)
GROUP BY playlist_id, fetched_at
