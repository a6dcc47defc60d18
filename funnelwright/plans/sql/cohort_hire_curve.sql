SELECT date_trunc('month', application_date)::DATE AS cohort_month, within_days,
       count(DISTINCT candidate_id) AS applicants,
       count(DISTINCT candidate_id) FILTER (accepted AND offer_date - application_date BETWEEN 0 AND within_days)
           AS hired,
       round(10000 * hired / count(DISTINCT candidate_id)) / 100 AS hired_pct
FROM (SELECT *, unnest([30, 45, 60, 90, 120]) AS within_days FROM applicants) LEFT JOIN offers USING (candidate_id)
WHERE application_date IS NOT NULL
GROUP BY 1, 2
