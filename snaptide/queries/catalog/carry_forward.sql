SELECT channel_id, title, guest_name, main_episode, mma_episode, toon_episode, publish_date,
       duration_in_seconds
FROM ${cumulative_merge}
