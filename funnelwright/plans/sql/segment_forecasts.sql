WITH calendar AS (
    SELECT month, row_number() OVER (ORDER BY month) AS x
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM history)
), counts AS (
    SELECT [channel, department, role_level] AS segment, month, count(*) AS n
    FROM hires JOIN calendar ON month = date_trunc('month', offer_date) GROUP BY ALL
), points AS (
    SELECT segment, month, x, coalesce(n, 0) AS y
    FROM (SELECT * FROM (SELECT DISTINCT segment FROM counts), calendar) LEFT JOIN counts USING (segment, month)
), lines AS (
    SELECT segment, if(count(*) = 1, 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY segment
), steps AS (
    SELECT segment, slope, intercept, max(month) AS last_month, max(x) AS last_x,
           stddev_samp(y - intercept - slope * x) AS residual_sd, unnest([1, 2, 3, 4, 5, 6]) AS step
    FROM points JOIN lines USING (segment) GROUP BY segment, slope, intercept
)
SELECT segment[1] AS source_channel, segment[2] AS department, segment[3] AS role_level,
       (last_month + to_months(step))::DATE AS month,
       greatest(intercept + slope * (last_x + step), 0) AS predicted_hires,
       sum(predicted_hires) OVER (PARTITION BY segment ORDER BY step) AS cumulative_hires, residual_sd
FROM steps
