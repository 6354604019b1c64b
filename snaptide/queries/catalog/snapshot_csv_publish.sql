SELECT channel_id, extraction_date, nullif(title, '') AS title, nullif(publish_date, '') AS publish_date,
       duration, nullif(tags, '') AS tags, nullif(category, '') AS category, view_counts, like_counts
FROM ${_dated_rows}
