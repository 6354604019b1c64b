SELECT * FROM ${tick_ingest}
