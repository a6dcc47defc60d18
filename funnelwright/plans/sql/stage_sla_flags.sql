WITH waits AS (
    SELECT *, (event_date + gap::INT <= DATE '2024-06-30') IS NOT TRUE AS still_open
    FROM timeline WHERE stage_name = 'Technical Assessment' AND event_date <= DATE '2024-06-30'
)
SELECT event_id, candidate_id, recruiter_id, if(still_open, DATE '2024-06-30' - event_date, gap)::INT AS wait_days,
       still_open, CASE WHEN wait_days > 5 THEN 'breach' WHEN wait_days > 3 THEN 'warning' ELSE 'ok' END AS status
FROM waits
WHERE (still_open AND outcome IN ('fail', 'withdrawn')) IS NOT TRUE
