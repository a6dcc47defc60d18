SELECT 'stage_conversion' AS report, count(DISTINCT (recruiter_id, stage_name)) AS row_count FROM handled_events
UNION ALL SELECT 'time_in_stage', count(DISTINCT [stage_name]) FROM gaps_with_repeats
UNION ALL SELECT 'source_quality', count(*) FROM (SELECT channel FROM applicants GROUP BY ALL HAVING count(*) >= 10)
UNION ALL SELECT 'acceptance_trend', count(DISTINCT [date_trunc('month', offer_date)]) FROM offers
UNION ALL SELECT 'time_to_hire', count(DISTINCT [department]) FROM hires
UNION ALL SELECT 'recruiter_cycle_time', count(DISTINCT [recruiter_name]) FROM spans
UNION ALL SELECT 'acceptance_by_level', count(DISTINCT (role_level, quarter)) FROM known_offers
UNION ALL SELECT 'rejection_mix', count(DISTINCT (recruiter_name, reject_reason)) FROM explained
