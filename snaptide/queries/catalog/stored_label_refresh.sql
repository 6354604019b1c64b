SELECT channel_id, run_date, s.title, s.guest_name AS old_guest_name, l.* EXCLUDE (title),
       (s.guest_name, s.main_episode, s.mma_episode, s.toon_episode)
           IS DISTINCT FROM (l.guest_name, l.main_episode, l.mma_episode, l.toon_episode) AS changed,
       len(video_stats) AS history_length
FROM catalog_state s JOIN ${_labels} l ON s.title IS NOT DISTINCT FROM l.title
