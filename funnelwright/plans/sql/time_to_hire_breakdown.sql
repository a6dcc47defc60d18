WITH cases AS (
    SELECT * FROM hires WHERE days >= 0
), each_day AS (
    SELECT offer_id, candidate_id, department, quarter, application_date + unnest(range(days))::INT AS day FROM cases
), phased AS (
    SELECT department, quarter, CASE WHEN event_id IS NULL THEN 'before_contact'
                                     WHEN stage_name IN (SELECT stage_name FROM funnel_stages) THEN stage_name
                                     ELSE 'other' END AS phase
    FROM each_day d LEFT JOIN dated_events e ON e.candidate_id = d.candidate_id AND event_date <= day
    QUALIFY row_number() OVER (PARTITION BY offer_id, day ORDER BY event_date DESC, event_id DESC) = 1
), means AS (
    SELECT department, quarter, phase, n,
           (SELECT count(*) FROM phased d
            WHERE d.department IS NOT DISTINCT FROM g.department AND d.quarter = g.quarter AND d.phase = p.phase) / n
           AS mean_days
    FROM (SELECT department, quarter, count(*) AS n FROM cases GROUP BY ALL) g,
         (SELECT stage_name AS phase FROM funnel_stages UNION VALUES ('before_contact'), ('other')) p
)
SELECT m.department, m.quarter, m.phase, m.n AS hires, m.mean_days, m.mean_days - e.mean_days AS change_days
FROM means m LEFT JOIN means e
    ON e.department IS NOT DISTINCT FROM m.department AND e.phase = m.phase AND e.quarter = m.quarter - INTERVAL 3 MONTH
