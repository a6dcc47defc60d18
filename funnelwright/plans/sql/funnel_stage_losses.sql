WITH fates AS (
    SELECT department, stage_name, stage_order, outcome
    FROM stage_events JOIN funnel_stages USING (stage_name) JOIN applicants USING (candidate_id)
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY stage_order DESC, event_date DESC, event_id DESC) = 1
)
SELECT department, s.stage_name, s.stage_order, count(*) FILTER (f.stage_order >= s.stage_order) AS reached,
       count(*) FILTER (f.stage_name = s.stage_name AND outcome = 'fail') AS failed,
       count(*) FILTER (f.stage_name = s.stage_name AND outcome = 'withdrawn') AS withdrawn,
       round(1000 * (failed + withdrawn) / nullif(reached, 0)) / 10 AS lost_pct
FROM fates f, funnel_stages s
GROUP BY department, s.stage_name, s.stage_order
