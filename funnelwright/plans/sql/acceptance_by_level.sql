SELECT role_level, quarter, count(*) AS offers, count(*) FILTER (accepted) AS accepted,
       round(1000 * count(*) FILTER (accepted) / count(*)) / 10 AS acceptance_pct
FROM known_offers
GROUP BY role_level, quarter
