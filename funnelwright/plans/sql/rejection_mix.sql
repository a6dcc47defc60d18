SELECT recruiter_name, reject_reason, count(*) AS rejections,
       round(1000 * count(*) / any_value(of_name)) / 10 AS pct_of_recruiter_rejections
FROM (SELECT *, count(*) OVER (PARTITION BY recruiter_name) AS of_name FROM explained)
GROUP BY recruiter_name, reject_reason
