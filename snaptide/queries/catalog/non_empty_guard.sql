SELECT * EXCLUDE (records) FROM ${snapshot_dir_scan} WHERE records = 0
