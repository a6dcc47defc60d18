SELECT stage_name AS from_stage, next_stage AS to_stage, count(*) AS moves, count(DISTINCT candidate_id) AS candidates,
       count(*) FILTER (recruiter_id <> next_recruiter_id) AS handovers, avg(gap) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY stage_name) AS share
FROM timeline
WHERE gap IS NOT NULL
GROUP BY stage_name, next_stage
