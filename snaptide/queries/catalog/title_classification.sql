SELECT DISTINCT r.channel_id, l.*
FROM snapshot_rows r JOIN ${_labels} l ON r.title IS NOT DISTINCT FROM l.title
