SELECT candidate_id, application_date, application_date + 3 AS due_date
FROM applicants a
WHERE application_date + 3 < (SELECT max(recorded_at)::DATE FROM stage_events)
  AND NOT EXISTS (SELECT 1 FROM stage_events e
                  WHERE e.candidate_id = a.candidate_id AND recorded_at::DATE <= application_date + 3)
