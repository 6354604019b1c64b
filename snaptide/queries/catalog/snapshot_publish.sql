SELECT * FROM ${csv_daily_overwrite}
