SELECT 'candidates' AS metric, count(*) AS value FROM applicants
UNION ALL SELECT 'stage_events', count(*) FROM stage_events
UNION ALL SELECT 'offers', count(*) FROM offers
UNION ALL SELECT 'recruiters', count(*) FROM recruiters
UNION ALL SELECT 'job_roles', count(*) FROM job_roles
UNION ALL SELECT 'date_inversions', count(*) FROM offers WHERE join_date < offer_date
UNION ALL SELECT 'orphaned_candidates', count(*) FROM applicants ANTI JOIN stage_events USING (candidate_id)
UNION ALL SELECT 'distinct_channels', count(DISTINCT channel) FROM applicants
