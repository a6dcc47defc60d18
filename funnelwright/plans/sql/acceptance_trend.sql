SELECT date_trunc('month', offer_date)::DATE AS month, count(*) AS offers_extended,
       count(*) FILTER (accepted) AS accepted,
       round(1000 * count(*) FILTER (accepted) / count(*)) / 10 AS acceptance_rate_pct
FROM offers
GROUP BY 1
