WITH winners AS (
    SELECT *, regexp_replace(source_channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM (SELECT * FROM candidates UNION ALL BY NAME SELECT * FROM candidate_imports)
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id
        ORDER BY application_date, batch_date NULLS FIRST, name, source_channel, role_level, department) = 1
), people AS (
    SELECT *, CASE WHEN stripped IS NULL THEN 'Unknown'
                   WHEN lower(stripped) LIKE '%linkedin%' OR lower(stripped) IN ('li', 'linked in') THEN 'LinkedIn'
                   ELSE stripped END AS channel
    FROM (SELECT false AS is_new, * FROM first_rows UNION ALL BY NAME SELECT true AS is_new, * FROM winners)
), all_offers AS (
    SELECT false AS is_new, * FROM offers UNION ALL BY NAME SELECT true AS is_new, * FROM current_offers
), channels AS (
    SELECT is_new, channel, count(DISTINCT candidate_id) AS n,
           count(DISTINCT candidate_id) FILTER (offer_id IS NOT NULL) AS offered,
           count(DISTINCT candidate_id) FILTER (accepted) AS hired
    FROM people LEFT JOIN all_offers USING (is_new, candidate_id) GROUP BY ALL HAVING n >= 10
), report_rows (is_new, report, segment, period, metrics, figures) AS (
    SELECT is_new, 'source_quality', channel, NULL::DATE,
           ['applications', 'offers_extended', 'offers_accepted',
            'offer_rate_pct', 'acceptance_rate_pct', 'source_quality_index'],
           [n, offered, hired, round(1000 * offered / n) / 10, round(1000 * hired / nullif(offered, 0)) / 10,
            round(10000 * hired / n) / 100]
    FROM channels
    UNION ALL
    SELECT is_new, 'acceptance_trend', NULL, date_trunc('month', offer_date)::DATE AS period,
           ['offers_extended', 'accepted', 'acceptance_rate_pct'],
           [count(*), count(*) FILTER (accepted), round(1000 * count(*) FILTER (accepted) / count(*)) / 10]
    FROM all_offers GROUP BY is_new, period
    UNION ALL
    SELECT is_new, 'time_to_hire', department, NULL, ['hires', 'median_tth_days', 'mean_tth_days'],
           [count(*), round(median(offer_date - application_date)), round(avg(offer_date - application_date))]
    FROM people JOIN all_offers USING (is_new, candidate_id) WHERE accepted GROUP BY is_new, department
    UNION ALL
    SELECT is_new, 'acceptance_by_level', role_level, date_trunc('quarter', offer_date)::DATE AS period,
           ['offers', 'accepted', 'acceptance_pct'],
           [count(*), count(*) FILTER (accepted), round(1000 * count(*) FILTER (accepted) / count(*)) / 10]
    FROM people JOIN all_offers USING (is_new, candidate_id) GROUP BY is_new, role_level, period
)
SELECT report, segment, period, metric,
       max(figure) FILTER (NOT is_new) AS old_value, max(figure) FILTER (is_new) AS new_value,
       CASE WHEN min(is_new) THEN 'added' WHEN NOT max(is_new) THEN 'removed'
            WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged' ELSE 'changed' END AS status
FROM (SELECT *, unnest(metrics) AS metric, unnest(figures) AS figure FROM report_rows)
GROUP BY report, segment, period, metric
