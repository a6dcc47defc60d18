SELECT 1 AS issue, 'duplicates_removed' AS metric, count(*) - count(DISTINCT candidate_id) AS value FROM candidates
UNION ALL SELECT 1, 'candidates_remaining', count(*) FROM applicants
UNION ALL SELECT 2, 'channels_before', count(DISTINCT source_channel) FROM applicants
UNION ALL SELECT 2, 'channels_after', count(DISTINCT channel) FROM applicants
UNION ALL SELECT 2, 'linkedin_candidates', count(*) FROM applicants WHERE channel = 'LinkedIn'
UNION ALL SELECT 3, 'orphaned_candidates', count(*) FROM applicants ANTI JOIN stage_events USING (candidate_id)
UNION ALL SELECT 4, 'reasons_labelled', count(*) FROM stage_events WHERE reject_reason IS NULL
UNION ALL SELECT 5, 'date_inversions', count(*) FROM offers WHERE join_date < offer_date
