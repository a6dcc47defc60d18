SELECT department, date_trunc('month', offer_date)::DATE AS month, count(*) AS hires, avg(days) AS mean_tth_days
FROM hires
WHERE days IS NOT NULL
GROUP BY 1, 2
