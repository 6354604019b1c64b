SELECT * FROM tick_archive
UNION ALL
(SELECT * EXCLUDE (line) FROM ${_local_rows} EXCEPT ALL SELECT * FROM tick_archive)
