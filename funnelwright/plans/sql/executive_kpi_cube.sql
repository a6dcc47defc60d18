SELECT ['department,role_level,quarter', 'department,role_level', 'department,quarter', 'department',
        'role_level,quarter', 'role_level', 'quarter', 'all'][grouping(department, role_level, quarter) + 1]
           AS grouped_by,
       department, role_level, quarter, count(DISTINCT candidate_id) AS applications,
       count(DISTINCT candidate_id) FILTER (offer_id IS NOT NULL) AS offered,
       count(DISTINCT candidate_id) FILTER (accepted) AS hired,
       median(offer_date - application_date) FILTER (accepted) AS median_tth_days
FROM (SELECT *, date_trunc('quarter', application_date)::DATE AS quarter FROM applicants)
LEFT JOIN offers USING (candidate_id)
GROUP BY CUBE (department, role_level, quarter)
HAVING applications > 0
