SELECT channel_id, title, extraction_date, history FROM ${cumulative_merge}
