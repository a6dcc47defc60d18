WITH logs AS (
    SELECT candidate_id, count(*) AS n, string_agg(stage_name, ' > ' ORDER BY event_date, event_id) AS stages
    FROM timeline GROUP BY candidate_id
), answers AS (
    SELECT candidate_id, count(*) AS n, bool_or(accepted) AS hired, bool_or(accepted IS NULL) AS pending
    FROM offers GROUP BY candidate_id
)
SELECT candidate_id, application_date, coalesce(logs.n, 0) AS events, coalesce(stages, '') AS path,
       event_date AS last_event_date, recruiters.name AS last_recruiter_name, coalesce(answers.n, 0) AS offers,
       CASE WHEN hired THEN 'hired' WHEN pending THEN 'offer_pending' WHEN answers.n > 0 THEN 'declined'
            WHEN logs.n IS NULL THEN 'no_events' WHEN outcome = 'fail' THEN 'rejected'
            WHEN outcome = 'withdrawn' THEN 'withdrawn' ELSE 'in_progress' END AS status
FROM applicants
LEFT JOIN logs USING (candidate_id)
LEFT JOIN answers USING (candidate_id)
LEFT JOIN (FROM timeline WHERE gap IS NULL) USING (candidate_id)
LEFT JOIN recruiters USING (recruiter_id)
