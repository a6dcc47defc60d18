WITH cells AS (
    SELECT recruiter_name, reject_reason, count(*) AS n FROM explained WHERE recruiter_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT recruiter_name, reject_reason, r.n * c.n / (SELECT sum(n) FROM cells) AS expected
    FROM (SELECT recruiter_name, sum(n) AS n FROM cells GROUP BY ALL) r,
         (SELECT reject_reason, sum(n) AS n FROM cells GROUP BY ALL) c
)
SELECT recruiter_name, reject_reason, coalesce(n, 0) AS observed, expected
FROM grid LEFT JOIN cells USING (recruiter_name, reject_reason)
