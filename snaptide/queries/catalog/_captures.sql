SELECT u.*, r.fetched_at FROM ${channel_uploads} u JOIN channel_responses r USING (response_id)
QUALIFY response_id = max(response_id) OVER (PARTITION BY channel_id, fetched_at)
