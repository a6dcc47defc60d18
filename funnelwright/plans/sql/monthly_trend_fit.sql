WITH points AS (
    SELECT 'applications' AS series, month, month_num, applications AS actual FROM history
    UNION ALL SELECT 'hires', month, month_num, hires FROM history
), lines AS (
    SELECT series, avg(actual) AS mean_actual, if(count(*) = 1, 0, regr_slope(actual, month_num)) AS slope,
           mean_actual - slope * avg(month_num) AS intercept,
           CASE WHEN count(*) > 1 THEN regr_r2(actual, month_num) END AS r_squared
    FROM points GROUP BY series
)
SELECT points.*, intercept + slope * month_num AS fitted, actual - fitted AS residual, lines.* EXCLUDE (series)
FROM points JOIN lines USING (series)
