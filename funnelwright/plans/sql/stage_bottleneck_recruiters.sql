SELECT stage_name,
       (row_number() OVER (PARTITION BY stage_name ORDER BY median(gap) DESC, count(gap) DESC, recruiter_id))::INT
           AS slow_rank,
       recruiter_id, name AS recruiter_name, count(gap) AS gaps, median(gap) AS median_days, stage_median_days
FROM timeline
JOIN recruiters USING (recruiter_id)
JOIN (SELECT stage_name, median(gap) AS stage_median_days FROM timeline GROUP BY ALL) USING (stage_name)
GROUP BY stage_name, recruiter_id, name, stage_median_days
HAVING count(gap) >= 10
QUALIFY slow_rank <= 10
