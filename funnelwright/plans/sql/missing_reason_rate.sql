SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(recruiter_id) = 0 THEN 'recruiter' ELSE 'all' END
           AS scope,
       month, recruiter_id, count(*) - count(reject_reason) AS null_reasons,
       count(*) FILTER (outcome = 'fail') AS failures,
       count(*) FILTER (outcome = 'fail' AND reject_reason IS NULL) AS failures_without_reason,
       round(1000 * failures_without_reason / nullif(failures, 0)) / 10 AS missing_pct
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM stage_events)
GROUP BY GROUPING SETS ((), (month), (recruiter_id))
