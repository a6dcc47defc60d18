SELECT stage_name, month, count(*) AS gaps, quantile_disc(gap, 0.5)::INT AS p50_days,
       quantile_disc(gap, 0.9)::INT AS p90_days, quantile_disc(gap, 0.99)::INT AS p99_days
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM gaps_with_repeats)
GROUP BY GROUPING SETS ((stage_name, month), (stage_name))
