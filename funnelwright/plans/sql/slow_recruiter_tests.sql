-- The p-value is the finite series for Student's t in Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH own AS (
    SELECT recruiter_id, count(span) AS n, avg(span) AS mean_days FROM spans GROUP BY recruiter_id HAVING n >= 2
), everyone AS (
    SELECT count(span) AS all_n, avg(span) AS all_mean, var_pop(span) * count(span) AS all_squares FROM spans
), sides AS (
    SELECT own.*, all_n - 2 AS dof, nullif(all_n - n, 0) AS rest_n, (mean_days - all_mean) * all_n / rest_n AS lead,
           1 / n + 1 / rest_n AS scale, all_squares - lead ** 2 / scale AS within_squares,
           CASE WHEN within_squares > 1e-9 THEN lead / sqrt(within_squares / dof * scale) END AS t_statistic
    FROM own, everyone
), tails AS (
    SELECT *, abs(1 - odd * 2 * h / pi() - sin(h) / sqrt(pi()) * coalesce(list_sum([
               exp(lgamma(j + (1 + odd) / 2) - lgamma(j + 1 + odd / 2)) * cos(h) ** (2 * j + odd)
               FOR j IN range(dof // 2)]), 0)) AS p
    FROM (SELECT *, atan(abs(t_statistic) / sqrt(dof)) AS h, dof % 2 AS odd FROM sides)
), adjusted AS (
    SELECT *, min(scaled) OVER (ORDER BY p DESC NULLS FIRST) AS q
    FROM (SELECT *, p * count(p) OVER () / count(p) OVER (ORDER BY p) AS scaled FROM tails)
)
SELECT recruiter_id, n AS spans, mean_days, t_statistic, round(p, 6) AS p_value, round(q, 6) AS q_value,
       (t_statistic > 0 AND q < 0.05) IS TRUE AS is_slow
FROM adjusted
