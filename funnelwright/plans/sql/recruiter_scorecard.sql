WITH speeds AS (
    SELECT recruiter_name, median(span) AS median_tth
    FROM (SELECT recruiter_name, max(last_date) - min(first_date) AS span FROM spans
          GROUP BY recruiter_name, candidate_id)
    WHERE span IS NOT NULL GROUP BY recruiter_name
), rates AS (
    SELECT recruiter_name, avg(accepted::INT) AS acceptance_rate,
           count(DISTINCT offer_id) FILTER (accepted) / count(DISTINCT offer_id) AS offer_acceptance_rate
    FROM handled_events JOIN offers USING (candidate_id)
    WHERE accepted IS NOT NULL GROUP BY recruiter_name
)
SELECT * FROM speeds JOIN rates USING (recruiter_name)
