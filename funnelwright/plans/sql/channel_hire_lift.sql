-- The p-value is the series for the incomplete gamma function in Abramowitz and Stegun, 6.5.29.
WITH channels AS (
    SELECT channel AS source_channel, count(*) AS applications,
           count(*) FILTER (candidate_id IN (SELECT candidate_id FROM hires)) AS hired
    FROM applicants GROUP BY channel
), tests AS (
    SELECT * EXCLUDE (n, hits), hired / applications / nullif((hits - hired) / nullif(n - applications, 0), 0) AS lift,
           coalesce(n * greatest(abs(hired * n - applications * hits) - n / 2, 0) ** 2
                    / nullif(applications * (n - applications) * hits * (n - hits), 0), 0) AS chi_square
    FROM (SELECT *, sum(applications) OVER () AS n, sum(hired) OVER () AS hits FROM channels)
    WHERE applications >= 10
), tails AS (
    SELECT *, CASE WHEN chi_square = 0 THEN 1 ELSE abs(1 - list_sum([
               exp((j + 0.5) * ln(chi_square / 2) - chi_square / 2 - lgamma(j + 1.5))
               FOR j IN range(chi_square::BIGINT + 200)])) END AS p
    FROM tests
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, p < 0.05 AS significant FROM tails
