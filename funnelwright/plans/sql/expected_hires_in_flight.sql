WITH fates AS (
    SELECT candidate_id, department, stage_name,
           CASE WHEN bool_or(accepted) THEN 'hired'
                WHEN count(offer_id) > 0 AND count(accepted) = count(offer_id) THEN 'lost'
                WHEN count(offer_id) = 0 AND outcome IN ('fail', 'withdrawn') THEN 'lost'
                ELSE 'open' END AS fate
    FROM timeline JOIN applicants USING (candidate_id) LEFT JOIN offers USING (candidate_id)
    WHERE gap IS NULL
    GROUP BY candidate_id, department, stage_name, outcome
), counted AS (
    SELECT * FROM fates WHERE fate = 'open'
    UNION
    SELECT candidate_id, department, t.stage_name, fate FROM fates JOIN timeline t USING (candidate_id)
    WHERE fate <> 'open'
)
SELECT department, stage_name, count(*) FILTER (fate = 'open') AS open_candidates,
       count(*) FILTER (fate <> 'open') AS past_candidates, count(*) FILTER (fate = 'hired') AS past_hires,
       open_candidates * past_hires / nullif(past_candidates, 0) AS expected_hires
FROM counted
GROUP BY department, stage_name
HAVING open_candidates > 0
