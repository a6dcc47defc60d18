SELECT candidate_id, stage_name, outcome, recruiter_id, event_date AS last_event_date, count(*) OVER w AS events,
       (event_date - min(event_date) OVER w)::INT AS days_in_process
FROM timeline
WINDOW w AS (PARTITION BY candidate_id)
QUALIFY gap IS NULL
