SELECT symbol, datetime, value, median(value) OVER around AS local_median, value / local_median - 1 AS deviation
FROM ${_session_ticks}
WINDOW around AS (
    PARTITION BY symbol, trade_date ORDER BY datetime, value ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND abs(deviation) > 0.05
