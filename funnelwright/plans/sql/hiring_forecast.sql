WITH line AS (
    SELECT if(count(*) = 1, 0, regr_slope(hires, month_num)) AS slope, avg(hires) - slope * avg(month_num) AS intercept,
           max(month) AS last_month, max(month_num) AS last_num
    FROM history HAVING count(*) > 0
), past AS (
    SELECT month, applications, hires, intercept + slope * month_num AS predicted_hires FROM history, line
), future AS (
    SELECT step, (last_month + to_months(step))::DATE AS month,
           greatest(intercept + slope * (last_num + step), 0) AS predicted_hires,
           (SELECT stddev_samp(hires - predicted_hires) FROM past) AS spread
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM line)
)
SELECT * FROM past
UNION ALL BY NAME
SELECT month, predicted_hires, sum(predicted_hires) OVER (ORDER BY step) AS cumulative_hires,
       predicted_hires - spread AS band_low, predicted_hires + spread AS band_high,
       18 - sum(predicted_hires) FILTER (step <= 3) OVER () AS shortfall, shortfall > 1e-9 AS at_risk
FROM future
