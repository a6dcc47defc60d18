SELECT d.salary_band, d.offer_date, count(*) AS offers_90d, count(*) FILTER (accepted) AS accepted_90d,
       round(1000 * accepted_90d / offers_90d) / 10 AS acceptance_pct
FROM (SELECT DISTINCT salary_band, offer_date FROM offers) d
JOIN offers o ON o.salary_band IS NOT DISTINCT FROM d.salary_band AND d.offer_date - o.offer_date BETWEEN 0 AND 89
GROUP BY 1, 2
