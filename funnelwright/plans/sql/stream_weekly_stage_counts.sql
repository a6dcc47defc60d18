SELECT date_trunc('week', event_date)::DATE AS week_start, stage_name, count(*) AS events,
       count(*) FILTER (outcome = 'pass') AS passed, count(*) FILTER (outcome = 'fail') AS failed,
       count(*) FILTER (outcome = 'withdrawn') AS withdrawn
FROM (SELECT DISTINCT * FROM stage_events)
WHERE recorded_at::DATE - event_date <= 7
GROUP BY 1, 2
