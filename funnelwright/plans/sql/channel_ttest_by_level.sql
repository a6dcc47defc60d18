-- The p-value is the finite series for Student's t in Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH sides AS (
    SELECT role_level, count(a) AS cohort_n, median(a) AS cohort_median, avg(a) AS cohort_mean,
           count(b) AS rest_n, median(b) AS rest_median, avg(b) AS rest_mean, count(*) - 2 AS dof,
           (cohort_mean - rest_mean) / nullif(sqrt(
               (var_pop(a) * cohort_n + var_pop(b) * rest_n) / nullif(dof, 0) * (1 / cohort_n + 1 / rest_n)), 0)
               AS t_statistic
    FROM (SELECT role_level, if(channel = 'LinkedIn', days, NULL) AS a, if(channel = 'LinkedIn', NULL, days) AS b
          FROM hires WHERE days IS NOT NULL)
    GROUP BY role_level
), tails AS (
    SELECT * EXCLUDE (dof, h, odd), 1 - odd * 2 * h / pi() - sin(h) / sqrt(pi()) * coalesce(list_sum([
               exp(lgamma(j + (1 + odd) / 2) - lgamma(j + 1 + odd / 2)) * cos(h) ** (2 * j + odd)
               FOR j IN range(dof // 2)]), 0) AS p
    FROM (SELECT *, atan(abs(t_statistic) / sqrt(abs(dof))) AS h, dof % 2 AS odd FROM sides)
)
SELECT * EXCLUDE (p), round(abs(p), 6) AS p_value, (p < 0.05) IS TRUE AS significant FROM tails
