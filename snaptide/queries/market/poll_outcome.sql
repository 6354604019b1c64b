SELECT poll_id, symbol, poll_date, outcome FROM ${_assessed_polls}
