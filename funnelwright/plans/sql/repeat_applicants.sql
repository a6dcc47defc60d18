WITH people AS (
    SELECT candidate_id, application_date, trim(regexp_replace(lower(name), '[\t-\r\x85\pZ]+', ' ', 'g')) AS person
    FROM applicants WHERE person <> '' AND application_date IS NOT NULL
), originals AS (
    SELECT * FROM people p
    WHERE NOT EXISTS (
        SELECT 1 FROM people q
        WHERE q.person = p.person AND q.application_date >= p.application_date - 3
          AND (q.application_date, q.candidate_id) < (p.application_date, p.candidate_id))
)
SELECT p.candidate_id, o.candidate_id AS original_id, count(*) OVER (PARTITION BY o.candidate_id) AS group_size,
       (p.application_date - o.application_date)::INT AS days_after
FROM people p ASOF JOIN originals o ON p.person = o.person AND p.application_date >= o.application_date
QUALIFY group_size > 1
