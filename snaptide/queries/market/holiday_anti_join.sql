SELECT poll_id, symbol, fetched_at FROM ${_polls} WHERE NOT is_holiday
