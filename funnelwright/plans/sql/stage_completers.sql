SELECT candidate_id, max(event_date) AS last_event_date
FROM stage_events
WHERE candidate_id IN (SELECT candidate_id FROM stage_events WHERE stage_name = 'Offer Extended' AND outcome = 'pass')
GROUP BY candidate_id
