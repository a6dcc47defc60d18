SELECT recruiter_id, week_start, count(*) AS held, count(*) FILTER (first_date >= week_start) AS started,
       count(*) FILTER (last_date < week_start + 7) AS ended
FROM (SELECT *, unnest(generate_series(date_trunc('week', first_date), last_date, INTERVAL 7 DAY))::DATE AS week_start
      FROM spans)
GROUP BY recruiter_id, week_start
