SELECT response_id, timezone('Asia/Kolkata', fetched_at) AS local_time,
       local_time::DATE::VARCHAR AS today, (local_time::DATE - 1)::VARCHAR AS yesterday
FROM channel_responses
