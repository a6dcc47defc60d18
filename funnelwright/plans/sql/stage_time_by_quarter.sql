SELECT date_trunc('quarter', event_date)::DATE AS quarter, stage_name, recruiter_id, count(*) AS gaps,
       median(gap) AS median_days
FROM gaps_with_repeats WHERE recruiter_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT date_trunc('quarter', event_date)::DATE, stage_name, NULL, count(*), median(gap)
FROM gaps_with_repeats GROUP BY 1, 2
