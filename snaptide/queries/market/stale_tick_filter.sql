SELECT poll_id, symbol, fetched_at, datetime, value FROM ${_assessed_polls} WHERE datetime::DATE >= poll_date
