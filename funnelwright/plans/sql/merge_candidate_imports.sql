WITH winners AS (
    SELECT *, regexp_replace(source_channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM (SELECT * FROM candidates UNION ALL BY NAME SELECT * FROM candidate_imports)
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id
        ORDER BY application_date, batch_date NULLS FIRST, name, source_channel, role_level, department) = 1
)
SELECT * EXCLUDE (stripped) REPLACE (
           CASE WHEN stripped IS NULL THEN 'Unknown'
                WHEN lower(stripped) LIKE '%linkedin%' OR lower(stripped) IN ('li', 'linked in') THEN 'LinkedIn'
                ELSE stripped END AS source_channel)
FROM winners
