-- The whole cumulative table twice: from the snapshots alone, and repaired with the late files.
WITH kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY repaired, channel_id ORDER BY extraction_date) AS run_no
    FROM (
        SELECT *, false AS repaired FROM ${select_rename}
        UNION ALL BY NAME
        SELECT *, true AS repaired FROM ${staging_partition_replace}
    )
    QUALIFY row_number() OVER (
        PARTITION BY repaired, channel_id, extraction_date, title
        ORDER BY publish_date, view_count DESC, like_count DESC, duration_in_seconds DESC
    ) = 1
), linked AS (
    SELECT *, title IS NULL OR lag(run_no) OVER days IS DISTINCT FROM run_no - 1 AS opens,
           title IS NULL OR lead(run_no) OVER days IS DISTINCT FROM run_no + 1 AS closes
    FROM kept
    WINDOW days AS (PARTITION BY repaired, channel_id, title ORDER BY run_no)
), stretches AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY repaired, channel_id, title ORDER BY run_no) AS stretch
    FROM linked
), listed AS (
    SELECT repaired, run_no, closes, channel_id, extraction_date AS run_date, title,
           first_value(TRY_CAST(regexp_extract(publish_date, '^\d{4}-\d\d-\d\d') AS DATE) IGNORE NULLS)
               OVER so_far AS publish_date,
           first_value(TRY_CAST(round_even(duration_in_seconds, 0) AS BIGINT) IGNORE NULLS)
               OVER so_far AS duration_in_seconds,
           extraction_date,
           string_agg(concat(extraction_date, ':', view_count, ':', like_count), '|') OVER so_far AS history
    FROM stretches
    WINDOW so_far AS (PARTITION BY repaired, channel_id, title, stretch ORDER BY run_no)
), vanished AS (
    SELECT l.* REPLACE (r.extraction_date AS run_date, NULL AS extraction_date, history || '|::' AS history)
    FROM listed l
    JOIN (SELECT DISTINCT repaired, channel_id, run_no, extraction_date FROM kept) r
        ON r.repaired = l.repaired AND r.channel_id = l.channel_id AND r.run_no = l.run_no + 1
    WHERE closes
)
SELECT repaired, channel_id, run_date, l.title, guest_name, publish_date, duration_in_seconds,
       main_episode, mma_episode, toon_episode, extraction_date, history
FROM (FROM listed UNION ALL FROM vanished) r JOIN ${_labels} l ON r.title IS NOT DISTINCT FROM l.title
