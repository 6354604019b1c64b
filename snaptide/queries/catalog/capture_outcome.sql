WITH answers AS (
    SELECT playlist_id, fetched_at, bool_and(readable) AS all_readable
    FROM (FROM ${_pages} UNION ALL BY NAME FROM ${_video_answers})
    GROUP BY ALL
), items AS (
    SELECT playlist_id, fetched_at, bool_and(is_valid) AS all_valid FROM ${_video_items} GROUP BY ALL
), matches AS (
    SELECT playlist_id, fetched_at, count(*) AS found FROM ${_matched_items} GROUP BY ALL
), tested AS (
    SELECT *, CASE WHEN NOT in_window THEN 'outside_window'
                   WHEN playlist_id IS NULL THEN 'no_playlist'
                   WHEN NOT all_readable THEN 'bad_response'
                   WHEN NOT all_valid THEN 'bad_item'
                   WHEN found IS NULL THEN 'empty' END AS fault
    FROM ${_captures}
    LEFT JOIN answers USING (playlist_id, fetched_at)
    LEFT JOIN items USING (playlist_id, fetched_at)
    LEFT JOIN matches USING (playlist_id, fetched_at)
)
SELECT channel_id, fetched_at, capture_date,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (
                FROM tested later
                WHERE later.channel_id = t.channel_id AND later.capture_date = t.capture_date
                  AND later.fetched_at > t.fetched_at AND later.fault IS NULL
            ) THEN 'superseded'
            ELSE 'accepted' END AS outcome,
       if(fault IS NULL, found, 0) AS videos
FROM tested t
