SELECT 'recruiters' AS table_name, 1 AS load_order, count(*) AS row_count,
       'recruiter_id,name,team,join_date,region' AS column_names
FROM recruiters
UNION ALL
SELECT 'job_roles', 2, count(*), 'role_id,title,department,level,headcount_target,open_date,closed_date'
FROM job_roles
UNION ALL
SELECT 'candidates', 3, count(*), 'candidate_id,name,source_channel,application_date,role_level,department,has_events'
FROM applicants
UNION ALL
SELECT 'stage_events', 4, count(*),
       'event_id,candidate_id,stage_name,event_date,recruiter_id,outcome,reject_reason,recorded_at'
FROM stage_events
UNION ALL
SELECT 'offers', 5, count(*),
       'offer_id,candidate_id,offer_date,offer_expiry,accepted,join_date,salary_band,date_inversion_flag'
FROM offers
