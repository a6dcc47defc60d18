WITH departments AS (
    SELECT DISTINCT department FROM applicants WHERE department IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(date_trunc('week', min(application_date)), max(application_date),
                                  INTERVAL 7 DAY))::DATE AS week
    FROM applicants
), weekly AS (
    SELECT department, week,
           (SELECT count(*) FROM applicants a
            WHERE a.department = d.department AND date_trunc('week', application_date) = week) AS applications,
           (SELECT count(*) FROM hires h
            WHERE h.department = d.department AND date_trunc('week', offer_date) = week) AS hires
    FROM departments d, calendar
), pairs AS (
    SELECT department, (b.week - a.week) // 7 AS lag_weeks, a.applications, b.hires
    FROM weekly a JOIN weekly b USING (department)
)
SELECT l.department, l.lag_weeks, count(hires) AS weeks, nullif(corr(applications, hires), 'NaN') AS r
FROM (SELECT department, unnest(range(13))::INT AS lag_weeks FROM departments) l
LEFT JOIN pairs USING (department, lag_weeks)
GROUP BY ALL
