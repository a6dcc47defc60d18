SELECT role_id, count(candidate_id) AS applicants,
       count(*) FILTER (candidate_id IN (SELECT candidate_id FROM hires)) AS hired,
       CASE WHEN seats >= 1 THEN count(candidate_id) / seats END AS applicants_per_seat
FROM (SELECT *, coalesce(headcount_target, 1) AS seats FROM job_roles) r
LEFT JOIN applicants a
    ON a.department = r.department AND role_level = level
   AND application_date BETWEEN open_date AND coalesce(closed_date, DATE '9999-12-31')
GROUP BY role_id, seats
