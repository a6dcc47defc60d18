SELECT candidate_id, name, channel AS source_channel, application_date, role_level, department,
       EXISTS (SELECT 1 FROM stage_events e WHERE e.candidate_id = a.candidate_id) AS has_events
FROM applicants a
