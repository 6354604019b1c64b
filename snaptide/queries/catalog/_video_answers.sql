SELECT response_id, request_key AS playlist_id, fetched_at,
       coalesce(json_type(answer, '$.items') = 'ARRAY', false) AS readable,
       json_extract(answer, '$.items[*]') AS items
FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM video_responses)
