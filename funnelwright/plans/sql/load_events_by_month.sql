WITH placed AS (
    SELECT date_trunc('quarter', recorded_at)::DATE AS delivered, date_trunc('month', event_date)::DATE AS month,
           candidate_id
    FROM stage_events
)
SELECT delivery, month, count(*) FILTER (delivered = delivery) AS added_rows, count(*) AS stored_rows,
       count(DISTINCT candidate_id) AS candidates
FROM (SELECT DISTINCT delivered AS delivery FROM placed) JOIN placed ON delivered <= delivery
GROUP BY delivery, month
