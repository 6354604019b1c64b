SELECT * FROM ${cumulative_merge}
UNION ALL BY NAME
SELECT * EXCLUDE (video_stats),
       if(len(video_stats) = 0, '', array_to_string(
           [concat(e.extraction_date, ':', e.view_count, ':', e.like_count) FOR e IN video_stats], '|'
       )) AS history
FROM catalog_state ANTI JOIN ${cumulative_merge} USING (channel_id, run_date)
