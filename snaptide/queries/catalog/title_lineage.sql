WITH RECURSIVE seen AS (
    SELECT *, dense_rank() OVER (PARTITION BY channel_id ORDER BY extraction_date) AS run_no FROM ${_readings}
), renamings AS (
    SELECT a.channel_id, a.title AS one, b.title AS other
    FROM seen a
    JOIN seen b ON a.channel_id = b.channel_id AND a.publish_date = b.publish_date AND b.run_no = a.run_no + 1
    ANTI JOIN seen x ON x.channel_id = a.channel_id AND x.title = a.title AND x.run_no = b.run_no
    ANTI JOIN seen y ON y.channel_id = a.channel_id AND y.title = b.title AND y.run_no = a.run_no
    WHERE a.publish_date LIKE '%Z'
), links AS (
    FROM renamings UNION SELECT channel_id, other, one FROM renamings
), titles AS (
    SELECT channel_id, title, min(extraction_date) AS first_seen FROM seen GROUP BY ALL
), relatives AS (
    SELECT *, title AS relative FROM titles
    UNION
    SELECT r.channel_id, title, first_seen, other
    FROM relatives r JOIN links l ON l.channel_id = r.channel_id AND l.one = r.relative
)
SELECT r.channel_id, r.title, r.first_seen, first(t.title ORDER BY t.first_seen, t.title) AS root_title,
       count(*) AS lineage_size
FROM relatives r JOIN titles t ON t.channel_id = r.channel_id AND t.title = r.relative
GROUP BY ALL
