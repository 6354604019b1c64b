SELECT * FROM tick_lines SEMI JOIN ${_listed_files} USING (file_name)
