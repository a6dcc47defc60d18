WITH line AS (
    SELECT count(*) AS months, avg(hires) AS mean_hires, if(count(*) = 1, 0, regr_slope(hires, month_num)) AS slope,
           mean_hires - slope * avg(month_num) AS intercept,
           CASE WHEN count(*) > 1 THEN regr_r2(hires, month_num) END AS r_squared
    FROM history HAVING count(*) > 0
)
SELECT *, (SELECT stddev_samp(hires - slope * month_num) FROM history) AS residual_sd, 18::DOUBLE AS target,
       list_sum([greatest(intercept + slope * (months + step), 0) FOR step IN [0, 1, 2]]) AS projected_hires,
       18 - projected_hires AS shortfall, shortfall > 1e-9 AS at_risk, 18 / 3 AS required_pace
FROM line
