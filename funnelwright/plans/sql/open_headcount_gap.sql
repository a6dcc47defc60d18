WITH demand AS (
    SELECT department, count(*) AS open_roles, sum(coalesce(headcount_target, 1))::BIGINT AS open_headcount
    FROM job_roles WHERE closed_date IS NULL AND department IS NOT NULL GROUP BY department
), lines AS (
    SELECT department, if(count(*) = 1, 0, regr_slope(hires, month_num)) AS slope,
           avg(hires) + slope * (max(month_num) - avg(month_num)) AS latest
    FROM department_history GROUP BY department
), supply AS (
    SELECT department, list_sum([greatest(latest + slope * step, 0) FOR step IN [1, 2, 3]]) AS projected_hires
    FROM lines
)
SELECT *, open_headcount - projected_hires AS shortfall, shortfall > 1e-9 AS at_risk,
       open_headcount / 3 AS required_pace
FROM demand LEFT JOIN supply USING (department)
