SELECT department, count(*) AS hires, round(median(days)) AS median_tth_days, round(avg(days)) AS mean_tth_days
FROM hires
GROUP BY department
