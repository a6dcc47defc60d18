SELECT * REPLACE (coalesce(reject_reason, 'Not Provided') AS reject_reason) FROM stage_events
