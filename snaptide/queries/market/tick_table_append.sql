SELECT symbol, datetime, value FROM ${tick_ingest}
