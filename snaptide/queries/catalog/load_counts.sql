SELECT channel_id, file_name, count(*) AS row_count FROM snapshot_rows GROUP BY ALL
