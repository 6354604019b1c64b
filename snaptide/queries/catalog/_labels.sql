SELECT title,
       CASE WHEN title LIKE 'Studio Talk%' THEN trim(split_part(title, '-', 2), ' ')
            WHEN title LIKE 'Cage Show%' THEN trim(split_part(title, 'with', 2), ' ')
            ELSE '-' END AS guest_name,
       coalesce(title ILIKE 'Studio Talk #%' OR title ILIKE 'Studio Talks #%' OR title LIKE '%#857%', false)
           AS main_episode,
       coalesce(title LIKE 'Cage Show%' OR title LIKE '%Watch Party%', false) AS mma_episode,
       coalesce(title LIKE '%Studio Toon%', false) AS toon_episode
FROM (
    SELECT title FROM snapshot_rows
    UNION SELECT title FROM catalog_state
    UNION SELECT title FROM ${video_flatten}
    UNION SELECT title FROM ${snapshot_csv_scan}
    UNION SELECT NULL
)
