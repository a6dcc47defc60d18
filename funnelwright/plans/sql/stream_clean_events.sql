SELECT DISTINCT event_id, candidate_id, stage_name, event_date, recruiter_id, name AS recruiter_name, outcome,
                coalesce(reject_reason, 'Not Provided') AS reject_reason
FROM stage_events LEFT JOIN recruiters USING (recruiter_id)
