WITH exits AS (
    SELECT department, application_date,
           (SELECT min(event_date) FROM stage_events e
            WHERE e.candidate_id = a.candidate_id AND event_date BETWEEN application_date AND DATE '2024-06-30'
              AND (outcome IN ('fail', 'withdrawn') OR outcome = 'pass' AND stage_name = 'Offer Extended')) AS exit_date
    FROM applicants a WHERE application_date <= DATE '2024-06-30'
), steps AS (
    SELECT department, (coalesce(exit_date, DATE '2024-06-30') - application_date)::INT AS days,
           (sum(count(*)) OVER (PARTITION BY department ORDER BY days DESC))::BIGINT AS at_risk,
           count(exit_date) AS exits
    FROM exits GROUP BY department, days
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY department ORDER BY days) AS survival
FROM steps WHERE exits > 0
