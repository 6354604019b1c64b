WITH elements AS (
    SELECT response_id, generate_subscripts(items, 1) AS item_no, playlist_id, fetched_at,
           unnest(items) AS item
    FROM ${_video_answers}
    WHERE readable
), texts AS (
    SELECT *, item ->> '$.contentDetails.duration' AS length,
           json_type(item, '$.statistics') = 'OBJECT' AS counted,
           coalesce(item ->> '$.statistics.viewCount', '0') AS views,
           coalesce(item ->> '$.statistics.likeCount', '0') AS likes
    FROM elements
)
SELECT response_id, item_no, item ->> '$.id' AS video_id, item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.publishedAt' AS publish_date,
       CASE WHEN regexp_full_match(length, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?')
                 AND length[-1] NOT IN ('P', 'T')
            THEN list_sum([
                part[:-2]::DOUBLE * MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[part[-1]]
                FOR part IN regexp_extract_all(length, '[\d.]+[WDHMS]')
            ]) END AS duration_in_seconds,
       coalesce(array_to_string(item ->> '$.snippet.tags[*]', '|'), '') AS tags,
       item ->> '$.snippet.categoryId' AS category,
       CASE WHEN counted AND views SIMILAR TO '[+-]?\d+' THEN TRY_CAST(views AS BIGINT) END AS view_count,
       CASE WHEN counted AND likes SIMILAR TO '[+-]?\d+' THEN TRY_CAST(likes AS BIGINT) END AS like_count,
       (title || publish_date || category) IS NOT NULL
           AND (duration_in_seconds + view_count + like_count) IS NOT NULL AS is_valid,
       playlist_id, fetched_at, length AS duration_text,
       coalesce(json_array_length(item, '$.snippet.tags'), 0) AS tag_count
FROM texts
