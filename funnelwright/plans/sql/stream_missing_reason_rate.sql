SELECT recorded_at::DATE AS entry_date, count(*) AS failures,
       count(*) - count(reject_reason) AS failures_without_reason,
       round(1000 * failures_without_reason / failures) / 10 AS missing_pct
FROM stage_events
WHERE outcome = 'fail'
GROUP BY 1
