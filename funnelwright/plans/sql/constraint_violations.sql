WITH cells AS (
    SELECT 'candidates' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM candidates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'stage_events', * FROM (SELECT COLUMNS(*)::TEXT FROM stage_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'offers', * FROM (SELECT COLUMNS(*)::TEXT FROM offers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'recruiters', * FROM (SELECT COLUMNS(*)::TEXT FROM recruiters)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'job_roles', * FROM (SELECT COLUMNS(*)::TEXT FROM job_roles)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), rules AS (
    SELECT table_name, unnest(column_names) AS column_name, rule
    FROM (VALUES ('candidates', 'primary_key', ['candidate_id']),
                 ('candidates', 'not_null', ['name', 'application_date']),
                 ('candidates', 'length', ['name', 'source_channel', 'role_level', 'department']),
                 ('stage_events', 'primary_key', ['event_id']),
                 ('stage_events', 'foreign_key', ['candidate_id', 'recruiter_id']),
                 ('stage_events', 'not_null', ['stage_name', 'event_date']),
                 ('stage_events', 'length', ['stage_name', 'outcome', 'reject_reason']),
                 ('offers', 'primary_key', ['offer_id']),
                 ('offers', 'foreign_key', ['candidate_id']),
                 ('offers', 'not_null', ['offer_date', 'offer_expiry']),
                 ('offers', 'length', ['salary_band']),
                 ('recruiters', 'primary_key', ['recruiter_id']),
                 ('recruiters', 'not_null', ['name', 'join_date']),
                 ('recruiters', 'length', ['name', 'team', 'region']),
                 ('job_roles', 'primary_key', ['role_id']),
                 ('job_roles', 'not_null', ['title', 'department', 'level', 'headcount_target', 'open_date']),
                 ('job_roles', 'length', ['title', 'department', 'level'])) AS t (table_name, rule, column_names)
)
SELECT table_name, column_name, rule,
       CASE rule
           WHEN 'primary_key' THEN count(cell) - count(DISTINCT cell)
           WHEN 'not_null' THEN count(cells.column_name) - count(cell)
           WHEN 'length' THEN count(*) FILTER (length(cell) > CASE
               WHEN column_name IN ('name', 'title', 'reject_reason') THEN 100
               WHEN column_name IN ('role_level', 'level', 'outcome', 'salary_band') THEN 20 ELSE 50 END)
           ELSE count(cell) FILTER (CASE column_name
               WHEN 'candidate_id' THEN cell NOT IN (SELECT candidate_id::TEXT FROM candidates)
               ELSE cell NOT IN (SELECT recruiter_id::TEXT FROM recruiters) END)
       END AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
