SELECT stage_name, round(median(gap), 1) AS median_days, round(quantile_cont(gap, 0.9), 1) AS p90_days,
       count(*) AS n_candidates
FROM gaps_with_repeats
GROUP BY stage_name
