SELECT DISTINCT *, datetime::DATE AS trade_date FROM ticks
