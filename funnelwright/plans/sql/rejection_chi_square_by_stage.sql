-- The p-value is the series for the incomplete gamma function in Abramowitz and Stegun, 6.5.29.
WITH cells AS (
    SELECT [stage_name] AS stage, recruiter_name, reject_reason, count(*) AS observed
    FROM explained WHERE recruiter_name IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT stage, sum(observed)::BIGINT AS rejections,
           (count(DISTINCT recruiter_name) - 1) * (count(DISTINCT reject_reason) - 1) AS dof
    FROM cells GROUP BY stage
), grid AS (
    SELECT stage, rejections, dof, coalesce(observed, 0) AS o, r.n * c.n / rejections AS e
    FROM sizes
    JOIN (SELECT stage, recruiter_name, sum(observed) AS n FROM cells GROUP BY ALL) r USING (stage)
    JOIN (SELECT stage, reject_reason, sum(observed) AS n FROM cells GROUP BY ALL) c USING (stage)
    LEFT JOIN cells USING (stage, recruiter_name, reject_reason)
), tests AS (
    SELECT stage[1] AS stage_name, rejections,
           sum(greatest(abs(o - e) - if(dof = 1, 0.5, 0), 0) ** 2 / e) AS chi_square, dof
    FROM grid GROUP BY stage, rejections, dof
), tails AS (
    SELECT *, CASE WHEN chi_square = 0 THEN 1 ELSE abs(1 - list_sum([
               exp((dof / 2 + j) * ln(chi_square / 2) - chi_square / 2 - lgamma(dof / 2 + j + 1))
               FOR j IN range(chi_square::BIGINT + 200)])) END AS p
    FROM tests
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, p < 0.05 AS significant FROM tails
