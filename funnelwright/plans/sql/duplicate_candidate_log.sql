SELECT candidate_id, count(*) - 1 AS removed_rows, count(DISTINCT candidates) AS distinct_versions,
       min(application_date) AS kept_date, max(application_date) AS latest_date,
       concat_ws(',', CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
                 CASE WHEN count(DISTINCT [source_channel]) > 1 THEN 'source_channel' END,
                 CASE WHEN count(DISTINCT [role_level]) > 1 THEN 'role_level' END,
                 CASE WHEN count(DISTINCT [department]) > 1 THEN 'department' END) AS conflicts
FROM candidates
GROUP BY candidate_id
HAVING count(*) > 1
