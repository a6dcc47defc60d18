-- The p-value is the finite series for Student's t in Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH sides AS (
    SELECT department, count(a) AS hires, avg(a) AS mean_days, count(b) AS rest_hires, avg(b) AS rest_mean_days,
           count(*) - 2 AS dof,
           (avg(a) - avg(b)) / nullif(sqrt(
               (var_pop(a) * count(a) + var_pop(b) * count(b)) / nullif(dof, 0) * (1 / count(a) + 1 / count(b))), 0)
               AS t_statistic
    FROM (SELECT d.department, if(h.department = d.department, days, NULL) AS a,
                 if(h.department = d.department, NULL, days) AS b
          FROM (SELECT DISTINCT department FROM hires) d, hires h WHERE days IS NOT NULL)
    GROUP BY department HAVING count(a) > 0
), tails AS (
    SELECT * EXCLUDE (dof, h, odd), 1 - odd * 2 * h / pi() - sin(h) / sqrt(pi()) * coalesce(list_sum([
               exp(lgamma(j + (1 + odd) / 2) - lgamma(j + 1 + odd / 2)) * cos(h) ** (2 * j + odd)
               FOR j IN range(dof // 2)]), 0) AS p
    FROM (SELECT *, atan(abs(t_statistic) / sqrt(abs(dof))) AS h, dof % 2 AS odd FROM sides)
)
SELECT * EXCLUDE (p), round(abs(p), 6) AS p_value, (p < 0.05) IS TRUE AS significant FROM tails
