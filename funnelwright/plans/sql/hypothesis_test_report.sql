-- The p-values are the series in Abramowitz and Stegun, 6.5.29, 26.7.3 and 26.7.4.
WITH ttest AS (
    SELECT count(*) - 2 AS dof,
           (avg(a) - avg(b)) / nullif(sqrt(
               (var_pop(a) * count(a) + var_pop(b) * count(b)) / nullif(dof, 0) * (1 / count(a) + 1 / count(b))), 0)
               AS t
    FROM (SELECT if(channel = 'LinkedIn', days, NULL) AS a, if(channel = 'LinkedIn', NULL, days) AS b
          FROM hires WHERE days IS NOT NULL)
), cells AS (
    SELECT recruiter_name, reject_reason, count(*) AS n FROM explained WHERE recruiter_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT recruiter_name, reject_reason, r.n * c.n / (SELECT sum(n) FROM cells) AS e,
           (SELECT (count(DISTINCT recruiter_name) - 1) * (count(DISTINCT reject_reason) - 1) FROM cells) AS dof
    FROM (SELECT recruiter_name, sum(n) AS n FROM cells GROUP BY ALL) r,
         (SELECT reject_reason, sum(n) AS n FROM cells GROUP BY ALL) c
), speeds AS (
    SELECT recruiter_name, median(span) AS x
    FROM (SELECT recruiter_name, max(last_date) - min(first_date) AS span FROM spans
          GROUP BY recruiter_name, candidate_id)
    WHERE span IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT recruiter_name, count(*) FILTER (accepted) / count(*) AS y
    FROM handled_events JOIN offers USING (candidate_id) WHERE accepted IS NOT NULL GROUP BY ALL
), tests AS (
    SELECT 'ttest' AS test, t AS statistic, dof, atan(abs(t) / sqrt(abs(dof))) AS h FROM ttest
    UNION ALL
    SELECT 'chi_square', sum(greatest(abs(coalesce(n, 0) - e) - if(dof = 1, 0.5, 0), 0) ** 2 / e), max(dof), NULL
    FROM grid LEFT JOIN cells USING (recruiter_name, reject_reason)
    UNION ALL
    SELECT 'pearson', nullif(corr(x, y), 'NaN') AS r, count(*) - 2, asin(if(abs(r) > 1, 1, abs(r)))
    FROM speeds JOIN rates USING (recruiter_name)
), tails AS (
    SELECT *, CASE
        WHEN test <> 'chi_square' THEN 1 - dof % 2 * 2 * h / pi() - sin(h) / sqrt(pi()) * coalesce(list_sum([
            exp(lgamma(j + (1 + dof % 2) / 2) - lgamma(j + 1 + dof % 2 / 2)) * cos(h) ** (2 * j + dof % 2)
            FOR j IN range(dof // 2)]), 0)
        WHEN statistic = 0 THEN 1
        ELSE 1 - list_sum([exp((dof / 2 + j) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + j + 1))
                           FOR j IN range(statistic::BIGINT + 200)]) END AS p
    FROM tests
)
SELECT test, statistic, if(statistic IS NULL, NULL, dof) AS dof, round(abs(p), 6) AS p_value,
       (p < 0.05) IS TRUE AS significant
FROM tails
