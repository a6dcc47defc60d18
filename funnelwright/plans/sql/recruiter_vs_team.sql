WITH members AS (
    SELECT *, [team] AS peers FROM spans JOIN recruiters USING (recruiter_id) WHERE span IS NOT NULL
), caseloads AS (
    SELECT peers, median(n) AS team_caseload
    FROM (SELECT peers, count(*) AS n FROM members GROUP BY peers, recruiter_id) GROUP BY peers
), teams AS (
    SELECT peers, team_caseload, median(span) AS team_median_days FROM members JOIN caseloads USING (peers) GROUP BY ALL
)
SELECT recruiter_id, recruiter_name, team, count(*) AS candidates, median(span) AS median_days, team_median_days,
       median(span) / nullif(team_median_days, 0) AS slowness_ratio, count(*) / team_caseload AS caseload_ratio
FROM members JOIN teams USING (peers)
GROUP BY recruiter_id, recruiter_name, team, team_median_days, team_caseload
