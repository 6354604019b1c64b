SELECT symbol, 'tick_data_' || poll_date || '.csv' AS file_name, datetime, value
FROM ${_assessed_polls}
WHERE outcome = 'accepted'
