-- The p-value is the series for the incomplete gamma function in Abramowitz and Stegun, 6.5.29.
WITH waits AS (
    SELECT stage_name, date_trunc('quarter', event_date)::DATE AS quarter, gap FROM timeline WHERE gap IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY stage_name, quarter, gap) AS tied,
           rank() OVER (PARTITION BY stage_name, quarter ORDER BY gap) + (tied - 1) / 2 AS mid_rank
    FROM (SELECT *, true AS own FROM waits
          UNION ALL
          SELECT stage_name, (quarter + INTERVAL 3 MONTH)::DATE, gap, false FROM waits)
), tests AS (
    SELECT stage_name, quarter, count(*) FILTER (own) AS gaps, median(gap) FILTER (own) AS median_days,
           count(*) FILTER (NOT own) AS previous_gaps, median(gap) FILTER (NOT own) AS previous_median_days,
           (avg(mid_rank) FILTER (own) - (gaps + 1) / 2) / previous_gaps AS chance_longer,
           (chance_longer - 0.5) ** 2 * gaps * previous_gaps * count(*) / nullif(var_samp(mid_rank), 0) AS z_squared
    FROM ranked GROUP BY stage_name, quarter HAVING gaps > 0 AND previous_gaps > 0
), tails AS (
    SELECT * EXCLUDE (z_squared), CASE WHEN z_squared = 0 THEN 1 ELSE abs(1 - list_sum([
               exp((j + 0.5) * ln(z_squared / 2) - z_squared / 2 - lgamma(j + 1.5))
               FOR j IN range(z_squared::BIGINT + 200)])) END AS p
    FROM tests
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, (p < 0.05 AND chance_longer > 0.5) IS TRUE AS slowed FROM tails
