SELECT symbol, as_of_date, days_left // 7 + 1 AS expiry_no, as_of_date + days_left::INT AS expiry,
       strftime(expiry, '%d-%b-%Y') AS folder, days_left
FROM (SELECT DISTINCT symbol, datetime::DATE AS as_of_date FROM ticks), range(21) ahead(days_left)
WHERE dayname(expiry) = 'Thursday'
