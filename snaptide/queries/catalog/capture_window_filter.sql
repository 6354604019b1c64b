SELECT r.* FROM channel_responses r JOIN ${channel_uploads} USING (response_id) WHERE in_window
