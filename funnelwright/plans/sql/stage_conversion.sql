SELECT recruiter_id, recruiter_name, stage_name, count(DISTINCT candidate_id) AS total_candidates,
       count(DISTINCT candidate_id) FILTER (outcome = 'pass') AS passed,
       round(1000 * passed / nullif(total_candidates, 0)) / 10 AS conversion_pct
FROM handled_events
GROUP BY recruiter_id, recruiter_name, stage_name
