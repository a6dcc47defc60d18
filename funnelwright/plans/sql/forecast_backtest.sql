WITH lines AS (
    SELECT department, o.month AS origin_month, o.month_num AS origin_num,
           regr_slope(k.hires, k.month_num) AS slope, regr_intercept(k.hires, k.month_num) AS intercept
    FROM department_history o JOIN department_history k USING (department)
    WHERE o.month_num >= 6 AND k.month_num <= o.month_num
    GROUP BY ALL
)
SELECT department, origin_month, (month_num - origin_num)::INT AS horizon,
       greatest(intercept + slope * month_num, 0) AS predicted_hires, hires AS actual_hires,
       predicted_hires - actual_hires AS error
FROM lines JOIN department_history USING (department)
WHERE horizon BETWEEN 1 AND 6
