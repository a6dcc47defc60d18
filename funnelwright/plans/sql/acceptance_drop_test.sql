-- The p-value is the series for the incomplete gamma function in Abramowitz and Stegun, 6.5.29.
WITH quarters AS (
    SELECT role_level, quarter, count(*) AS offers, count(*) FILTER (accepted) AS accepted
    FROM known_offers GROUP BY ALL
), pairs AS (
    SELECT q.*, p.offers AS previous_offers, p.accepted AS previous_accepted,
           (q.accepted + p.accepted) / (q.offers + p.offers) AS share
    FROM quarters q
    JOIN quarters p ON p.role_level IS NOT DISTINCT FROM q.role_level AND p.quarter + INTERVAL 3 MONTH = q.quarter
), tests AS (
    SELECT * EXCLUDE (share), CASE WHEN share IN (0, 1) THEN 0 ELSE list_sum([
               greatest(abs(cell[1] - cell[2]) - 0.5, 0) ** 2 / cell[2]
               FOR cell IN [[accepted, offers * share], [offers - accepted, offers * (1 - share)],
                            [previous_accepted, previous_offers * share],
                            [previous_offers - previous_accepted, previous_offers * (1 - share)]]]) END AS chi_square
    FROM pairs
), tails AS (
    SELECT *, CASE WHEN chi_square = 0 THEN 1 ELSE abs(1 - list_sum([
               exp((j + 0.5) * ln(chi_square / 2) - chi_square / 2 - lgamma(j + 1.5))
               FOR j IN range(chi_square::BIGINT + 200)])) END AS p
    FROM tests
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value,
       p < 0.05 AND accepted * previous_offers < previous_accepted * offers AS dropped
FROM tails
