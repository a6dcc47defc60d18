WITH delays AS (
    SELECT team, (epoch_us(recorded_at) - epoch_us(event_date::TIMESTAMP)) / 3600e6 AS hours
    FROM (SELECT DISTINCT * FROM stage_events WHERE event_date IS NOT NULL) LEFT JOIN recruiters USING (recruiter_id)
)
SELECT scope, team, count(*) AS events, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours
FROM (SELECT 'all' AS scope, NULL::VARCHAR AS team, hours FROM delays UNION ALL SELECT 'team', team, hours FROM delays)
GROUP BY scope, team
