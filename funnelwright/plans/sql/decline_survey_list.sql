WITH last_offers AS (
    SELECT * FROM known_offers
    QUALIFY bool_and(accepted IS FALSE) OVER (PARTITION BY candidate_id)
        AND row_number() OVER (PARTITION BY candidate_id ORDER BY offer_date DESC, offer_id DESC) = 1
)
SELECT o.candidate_id, offer_id, salary_band, days::INT AS days_to_offer,
       last(recruiter_id ORDER BY event_date, event_id) FILTER (recruiter_id IS NOT NULL) AS recruiter_id,
       (max(gap) FILTER (event_date + gap::INT <= offer_date))::INT AS longest_wait_days
FROM last_offers o LEFT JOIN timeline t ON t.candidate_id = o.candidate_id AND event_date <= offer_date
GROUP BY o.candidate_id, offer_id, salary_band, days
