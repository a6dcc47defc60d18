WITH segments AS (
    SELECT quarter, role_level, salary_band, count(*) / sum(count(*)) OVER (PARTITION BY quarter) AS weight,
           count(*) FILTER (accepted) / count(*) AS rate
    FROM known_offers WHERE quarter IS NOT NULL GROUP BY quarter, role_level, salary_band
), shifted AS (
    SELECT * REPLACE ((quarter + INTERVAL 3 MONTH)::DATE AS quarter) FROM segments
), paired AS (
    SELECT coalesce(a.quarter, b.quarter) AS quarter, coalesce(a.role_level, b.role_level) AS role_level,
           coalesce(a.salary_band, b.salary_band) AS salary_band,
           coalesce(a.weight, 0) AS w0, coalesce(b.weight, 0) AS w1,
           coalesce(a.rate, b.rate) AS r0, coalesce(b.rate, a.rate) AS r1
    FROM shifted a
    FULL JOIN segments b
        ON a.quarter = b.quarter AND a.role_level IS NOT DISTINCT FROM b.role_level
       AND a.salary_band IS NOT DISTINCT FROM b.salary_band
)
SELECT quarter, role_level, salary_band, 50 * (r1 - r0) * (w0 + w1) AS rate_effect,
       50 * (w1 - w0) * (r0 + r1) AS mix_effect
FROM paired
WHERE quarter IN (SELECT quarter FROM segments INTERSECT SELECT quarter FROM shifted)
