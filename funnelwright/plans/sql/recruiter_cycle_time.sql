SELECT recruiter_name, count(DISTINCT candidate_id) AS candidates_handled, median(span) AS median_tth_days,
       round(10 * sum(span) / count(span)) / 10 AS avg_tth_days
FROM spans
GROUP BY recruiter_name
