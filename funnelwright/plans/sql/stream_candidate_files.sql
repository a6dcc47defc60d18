SELECT file_name, fields[1]::BIGINT AS candidate_id, fields[2] AS name,
       CASE WHEN stripped IS NULL THEN 'Unknown'
            WHEN lower(stripped) LIKE '%linkedin%' OR lower(stripped) IN ('li', 'linked in') THEN 'LinkedIn'
            ELSE stripped END AS source_channel,
       fields[4]::DATE AS application_date, fields[5] AS role_level, fields[6] AS department
FROM (SELECT *, regexp_replace(fields[3], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped FROM judged_lines)
WHERE feed = 'candidates' AND status = 'ok' AND fields[1] IS NOT NULL
