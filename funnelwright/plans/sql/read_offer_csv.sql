SELECT line_id, status, f[1]::BIGINT AS offer_id, f[2]::BIGINT AS candidate_id, f[3]::DATE AS offer_date,
       f[4]::DATE AS offer_expiry, f[5]::BOOLEAN AS accepted, f[6]::DATE AS join_date, f[7] AS salary_band
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS f FROM judged_lines)
WHERE feed = 'offers' AND status IS NOT NULL
