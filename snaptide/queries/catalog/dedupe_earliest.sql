SELECT channel_id, extraction_date, title, publish_date, duration, tags, category, view_counts, like_counts,
       count(*) OVER (PARTITION BY channel_id, extraction_date, title) AS copies
FROM ${_dated_rows}
QUALIFY row_number() OVER (
    PARTITION BY channel_id, extraction_date, title
    ORDER BY publish_date, view_counts DESC, like_counts DESC, duration DESC, tags DESC, category DESC
) = 1
