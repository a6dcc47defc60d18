WITH facts AS (
    SELECT date_trunc('month', application_date) AS month, 1 AS application FROM applicants
    UNION ALL BY NAME
    SELECT date_trunc('month', offer_date) AS month, 1 AS hire FROM offers WHERE accepted
)
SELECT month::DATE AS month, count(application) AS applications, count(hire) AS hires,
       (row_number() OVER (ORDER BY month) - 1)::INT AS month_num
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM facts)
LEFT JOIN facts USING (month)
GROUP BY month
