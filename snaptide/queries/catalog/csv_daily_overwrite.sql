SELECT channel_id, o.capture_date AS extraction_date, nullif(title, '') AS title,
       nullif(publish_date, '') AS publish_date, duration_in_seconds AS duration,
       '[' || coalesce(array_to_string([
           if(contains(tag, ''''), '"' || tag || '"', '''' || tag || '''')
           FOR tag IN string_split(tags, '|')[:tag_count::INT]
       ], ', '), '') || ']' AS tags,
       category, view_count AS view_counts, like_count AS like_counts
FROM ${capture_outcome} o
JOIN ${_captures} USING (channel_id, fetched_at)
JOIN ${_matched_items} USING (playlist_id, fetched_at)
WHERE outcome = 'accepted'
