WITH facts AS (
    SELECT candidate_id, event_id, event_date FROM stage_events WHERE stage_name = 'Offer Extended' AND outcome = 'pass'
    UNION ALL BY NAME
    SELECT * FROM offers
), people AS (
    SELECT candidate_id,
           unnest([CASE WHEN count(offer_id) = 0 THEN 'pass_without_offer' END,
                   CASE WHEN count(event_id) = 0 THEN 'offer_without_pass' END,
                   CASE WHEN min(offer_date) < min(event_date) THEN 'offer_before_pass' END,
                   CASE WHEN count(*) FILTER (accepted) > 1 THEN 'accepted_twice' END]) AS finding,
           min(event_date) AS first_pass_date, min(offer_date) AS first_offer_date, count(offer_id) AS offers
    FROM facts WHERE candidate_id IS NOT NULL GROUP BY candidate_id
)
SELECT * FROM people WHERE finding IS NOT NULL
