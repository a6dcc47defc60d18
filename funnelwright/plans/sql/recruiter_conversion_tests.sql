-- The p-value is the series for the incomplete gamma function in Abramowitz and Stegun, 6.5.29.
WITH rates AS (
    SELECT recruiter_id, recruiter_name, stage_name, count(DISTINCT candidate_id) AS seen,
           count(DISTINCT candidate_id) FILTER (outcome = 'pass') AS passed
    FROM handled_events WHERE stage_name IS NOT NULL GROUP BY recruiter_id, recruiter_name, stage_name
), tests AS (
    SELECT *, coalesce(n * greatest(abs(passed * n - seen * hits) - n / 2, 0) ** 2
                       / nullif(seen * (n - seen) * hits * (n - hits), 0), 0) AS chi_square
    FROM (SELECT *, sum(seen) OVER stage AS n, sum(passed) OVER stage AS hits
          FROM rates WINDOW stage AS (PARTITION BY stage_name))
    WHERE seen >= 10
), tails AS (
    SELECT *, CASE WHEN chi_square = 0 THEN 1 ELSE abs(1 - list_sum([
               exp((j + 0.5) * ln(chi_square / 2) - chi_square / 2 - lgamma(j + 1.5))
               FOR j IN range(chi_square::BIGINT + 200)])) END AS p
    FROM tests
), adjusted AS (
    SELECT *, min(scaled) OVER (ORDER BY p DESC) AS q
    FROM (SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS scaled FROM tails)
)
SELECT recruiter_id, recruiter_name, stage_name, seen AS total_candidates, passed,
       round(1000 * passed / seen) / 10 AS conversion_pct,
       round(1000 * (hits - passed) / nullif(n - seen, 0)) / 10 AS peer_conversion_pct, round(q, 6) AS q_value,
       CASE WHEN q >= 0.05 THEN 'usual' WHEN passed * n < seen * hits THEN 'low' ELSE 'high' END AS verdict
FROM adjusted
