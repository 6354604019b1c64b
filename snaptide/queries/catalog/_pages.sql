SELECT response_id, request_key AS playlist_id, fetched_at, page_token,
       coalesce(json_type(answer, '$.items') = 'ARRAY', false) AS readable,
       nullif(answer ->> '$.nextPageToken', '') AS next_token,
       json_extract(answer, '$.items[*]') AS items
FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM playlist_pages)
