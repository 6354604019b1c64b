SELECT poll_id, symbol, trade_date, datetime, value AS index_value FROM ${tick_ingest}
