SELECT * EXCLUDE (line) FROM ${_local_rows} WHERE datetime IS NOT NULL AND value IS NOT NULL
