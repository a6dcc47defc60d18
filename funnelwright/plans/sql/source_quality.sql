SELECT channel AS source_channel, count(*) AS applications,
       count(*) FILTER (candidate_id IN (SELECT candidate_id FROM offers)) AS offers_extended,
       count(*) FILTER (candidate_id IN (SELECT candidate_id FROM offers WHERE accepted)) AS offers_accepted,
       round(1000 * offers_extended / applications) / 10 AS offer_rate_pct,
       round(1000 * offers_accepted / nullif(offers_extended, 0)) / 10 AS acceptance_rate_pct,
       round(10000 * offers_accepted / applications) / 100 AS source_quality_index
FROM applicants
GROUP BY channel
HAVING count(*) >= 10
