WITH judged_recruiters AS (
    SELECT recruiter_id,
           CASE WHEN name IS NULL OR join_date IS NULL THEN 'missing_value'
                WHEN length(name) > 100 OR length(team) > 50 OR length(region) > 50 THEN 'too_long'
                ELSE 'loaded' END AS verdict
    FROM recruiters
), judged_candidates AS (
    SELECT candidate_id,
           CASE WHEN row_number() OVER w > 1 THEN 'duplicate'
                WHEN name IS NULL OR application_date IS NULL THEN 'missing_value'
                WHEN length(name) > 100 OR length(source_channel) > 50 OR length(role_level) > 20
                     OR length(department) > 50 THEN 'too_long'
                ELSE 'loaded' END AS verdict
    FROM candidates
    WINDOW w AS (PARTITION BY candidate_id ORDER BY application_date, name, source_channel, role_level, department)
), judged AS (
    SELECT 'recruiters' AS table_name, verdict FROM judged_recruiters
    UNION ALL
    SELECT 'candidates', verdict FROM judged_candidates
    UNION ALL
    SELECT 'stage_events',
           CASE WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'duplicate'
                WHEN stage_name IS NULL OR event_date IS NULL THEN 'missing_value'
                WHEN length(stage_name) > 50 OR length(outcome) > 20 OR length(reject_reason) > 100 THEN 'too_long'
                WHEN candidate_id IS NOT NULL AND c.verdict IS DISTINCT FROM 'loaded' THEN 'no_parent'
                WHEN recruiter_id IS NOT NULL AND r.verdict IS DISTINCT FROM 'loaded' THEN 'no_parent'
                ELSE 'loaded' END
    FROM stage_events
    LEFT JOIN (FROM judged_candidates WHERE verdict <> 'duplicate') c USING (candidate_id)
    LEFT JOIN judged_recruiters r USING (recruiter_id)
    UNION ALL
    SELECT 'offers',
           CASE WHEN offer_date IS NULL OR offer_expiry IS NULL THEN 'missing_value'
                WHEN length(salary_band) > 20 THEN 'too_long'
                WHEN candidate_id IS NOT NULL AND c.verdict IS DISTINCT FROM 'loaded' THEN 'no_parent'
                ELSE 'loaded' END
    FROM offers LEFT JOIN (FROM judged_candidates WHERE verdict <> 'duplicate') c USING (candidate_id)
)
SELECT table_name, verdict, count(*) AS row_count FROM judged GROUP BY ALL
