WITH listings AS (
    SELECT DISTINCT playlist_id, fetched_at, video_id, if(i.item_no IS NULL, capture_date, NULL) AS lost_on
    FROM ${_listed} LEFT JOIN ${_video_items} i USING (playlist_id, fetched_at, video_id)
    WHERE video_id IS NOT NULL
)
SELECT playlist_id, video_id, count(*) AS listed_captures, count(lost_on) AS unresolved_captures,
       min(lost_on) AS first_date, max(lost_on) AS last_date
FROM listings
GROUP BY ALL
HAVING count(lost_on) > 0
