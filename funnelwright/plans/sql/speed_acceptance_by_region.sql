-- The p-value is the finite series for Student's t in Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH speeds AS (
    SELECT [region] AS place, recruiter_name, median(span) AS x
    FROM (SELECT region, recruiter_name, max(event_date) - min(event_date) AS span
          FROM handled_events WHERE candidate_id IS NOT NULL GROUP BY region, recruiter_name, candidate_id)
    WHERE span IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT [region] AS place, recruiter_name, count(*) FILTER (accepted) / count(*) AS y
    FROM handled_events JOIN offers USING (candidate_id) WHERE accepted IS NOT NULL GROUP BY ALL
), tests AS (
    SELECT place[1] AS region, count(*) AS points, nullif(corr(x, y), 'NaN') AS r
    FROM speeds JOIN rates USING (place, recruiter_name) GROUP BY place
), tails AS (
    SELECT *, abs(1 - odd * 2 * h / pi() - sin(h) / sqrt(pi()) * coalesce(list_sum([
               exp(lgamma(j + (1 + odd) / 2) - lgamma(j + 1 + odd / 2)) * cos(h) ** (2 * j + odd)
               FOR j IN range((points - 2) // 2)]), 0)) AS p
    FROM (SELECT *, asin(if(abs(r) > 1, 1, abs(r))) AS h, points % 2 AS odd FROM tests)
)
SELECT region, points, r, round(p, 6) AS p_value,
       CASE WHEN r < -0.3 THEN 'negative' WHEN r > 0.3 THEN 'positive' ELSE 'weak' END AS direction,
       (p < 0.05) IS TRUE AS significant
FROM tails
