SELECT poll_id, symbol, poll_date AS trade_date, datetime, value
FROM ${_assessed_polls}
WHERE outcome = 'accepted' AND value <> 0
