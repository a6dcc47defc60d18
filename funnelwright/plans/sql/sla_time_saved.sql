WITH hired AS (
    SELECT candidate_id, department, application_date, min(offer_date) AS hire_date
    FROM hires WHERE days >= 0 GROUP BY ALL
), savings AS (
    SELECT department, hire_date - application_date AS days,
           (SELECT coalesce(sum(gap - 5), 0) FROM timeline t
            WHERE t.candidate_id = h.candidate_id AND stage_name = 'Technical Assessment' AND gap > 5
              AND event_date >= application_date AND event_date + gap::INT <= hire_date) AS saved
    FROM hired h
)
SELECT department, count(*) AS hired, count(*) FILTER (saved > 0) AS delayed, avg(days) AS mean_tth_days,
       avg(days - saved) AS mean_tth_days_within_sla
FROM savings GROUP BY department
