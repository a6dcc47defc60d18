-- Definitions that the other statements build on. DuckDB sorts nulls last unless told otherwise.
WITH first_rows AS (
    SELECT *, regexp_replace(source_channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id ORDER BY application_date, name, source_channel, role_level, department) = 1
), applicants AS (
    SELECT *, CASE WHEN stripped IS NULL THEN 'Unknown'
                   WHEN lower(stripped) LIKE '%linkedin%' OR lower(stripped) IN ('li', 'linked in') THEN 'LinkedIn'
                   ELSE stripped END AS channel
    FROM first_rows
), known_offers AS (
    SELECT *, offer_date - application_date AS days, date_trunc('quarter', offer_date)::DATE AS quarter
    FROM offers JOIN applicants USING (candidate_id)
), hires AS (
    SELECT * FROM known_offers WHERE accepted
), dated_events AS (
    SELECT * FROM stage_events WHERE candidate_id IS NOT NULL AND event_date IS NOT NULL
), gaps_with_repeats AS (
    SELECT *, lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) - event_date AS gap
    FROM dated_events
    QUALIFY gap IS NOT NULL
), timeline AS (
    SELECT *, lead(event_date) OVER w - event_date AS gap, lead(stage_name) OVER w AS next_stage,
           lead(recruiter_id) OVER w AS next_recruiter_id
    FROM (SELECT DISTINCT * FROM dated_events)
    WINDOW w AS (PARTITION BY candidate_id ORDER BY event_date, event_id)
), handled_events AS (
    SELECT e.*, r.name AS recruiter_name, r.team, r.region FROM stage_events e JOIN recruiters r USING (recruiter_id)
), spans AS (
    SELECT recruiter_id, recruiter_name, candidate_id, min(event_date) AS first_date, max(event_date) AS last_date,
           last_date - first_date AS span
    FROM handled_events WHERE candidate_id IS NOT NULL
    GROUP BY recruiter_id, recruiter_name, candidate_id
), explained AS (
    SELECT * FROM handled_events WHERE outcome = 'fail' AND reject_reason <> 'Not Provided'
), history AS (
    SELECT month, (row_number() OVER (ORDER BY month) - 1)::INT AS month_num, applications,
           (SELECT count(*) FROM offers WHERE accepted AND date_trunc('month', offer_date) = month) AS hires
    FROM (SELECT date_trunc('month', application_date)::DATE AS month, count(*) AS applications
          FROM applicants WHERE application_date IS NOT NULL GROUP BY ALL)
), department_history AS (
    SELECT department, month, row_number() OVER (PARTITION BY department ORDER BY month) AS month_num,
           (SELECT count(*) FROM hires h
            WHERE h.department = m.department AND date_trunc('month', offer_date) = month) AS hires
    FROM (SELECT DISTINCT department, date_trunc('month', application_date)::DATE AS month
          FROM applicants WHERE department IS NOT NULL AND application_date IS NOT NULL) m
), offer_states AS (
    SELECT NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, * FROM offers
    UNION BY NAME
    SELECT * FROM offer_changes
), current_offers AS (
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM offer_states
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
), split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
               nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM export_lines
), feed_types (feed, types) AS (
    VALUES ('candidates', ['bigint', 'text', 'text', 'date', 'text', 'text']),
           ('stage_events', ['bigint', 'bigint', 'text', 'date', 'bigint', 'text', 'text']),
           ('offers', ['bigint', 'bigint', 'date', 'date', 'boolean', 'date', 'text']),
           ('recruiters', ['bigint', 'text', 'text', 'date', 'text']),
           ('job_roles', ['bigint', 'text', 'text', 'text', 'int', 'date', 'date'])
), judged_lines AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line_text = '' THEN NULL
        WHEN types IS NULL OR fields IS NULL OR len(fields) <> len(types) THEN 'malformed'
        WHEN list_contains([CASE types[i]
                WHEN 'bigint' THEN fields[i] SIMILAR TO '-?[0-9]+' AND try_cast(fields[i] AS BIGINT) IS NOT NULL
                WHEN 'int' THEN fields[i] SIMILAR TO '-?[0-9]+' AND try_cast(fields[i] AS INT) IS NOT NULL
                WHEN 'date' THEN fields[i] SIMILAR TO '\d{4}-\d\d-\d\d'
                    AND coalesce(year(try_cast(fields[i] AS DATE)), 0) > 0
                WHEN 'boolean' THEN lower(fields[i]) IN ('true', 'false')
                END FOR i IN generate_series(1, len(types)) IF fields[i] IS NOT NULL], false) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM split_lines LEFT JOIN feed_types USING (feed)
)
