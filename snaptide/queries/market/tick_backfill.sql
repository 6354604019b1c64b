SELECT * FROM ${drop_invalid_ticks} SEMI JOIN ${_listed_files} USING (file_name)
