SELECT channel_id, title, count(*) AS points, regr_intercept(ln(view_counts), ln(age)) AS intercept,
       regr_slope(ln(view_counts), ln(age)) AS exponent, pow(corr(ln(view_counts), ln(age)), 2) AS r_squared,
       exp(intercept + exponent * ln(90)) AS views_at_90
FROM ${_readings}
WHERE view_counts > 0 AND age BETWEEN 1 AND 60
GROUP BY channel_id, title
HAVING count(*) >= 5 AND count(DISTINCT age) > 1 AND count(DISTINCT view_counts) > 1
