SELECT response_id, request_key AS channel_id, local_time::DATE AS capture_date,
       hour(local_time) = 23 AND minute(local_time) <= 5 AS in_window,
       TRY_CAST(body AS JSON) ->> '$.items[0].contentDetails.relatedPlaylists.uploads' AS playlist_id
FROM channel_responses JOIN ${local_date_keys} USING (response_id)
