WITH series AS (
    SELECT department, 'acceptance_pct' AS metric, quarter, 100 * count(*) FILTER (accepted) / count(*) AS value
    FROM known_offers GROUP BY department, quarter
    UNION ALL
    SELECT department, 'median_tth_days', quarter, median(days) FILTER (accepted)
    FROM known_offers GROUP BY department, quarter
)
SELECT s.*, s.value - p.value AS change, 100 * (s.value - p.value) / nullif(p.value, 0) AS change_pct
FROM series s
LEFT JOIN series p
    ON p.department IS NOT DISTINCT FROM s.department AND p.metric = s.metric
   AND p.quarter + INTERVAL 3 MONTH = s.quarter
WHERE s.quarter IS NOT NULL
