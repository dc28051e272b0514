-- leave by month: plain-SQL statement of the report.
WITH ld AS (SELECT employee_id, CAST(d AS DATE) AS d, CASE WHEN number_of_days < 1 THEN number_of_days ELSE 1 END AS v
            FROM (SELECT *, unnest(generate_series(CAST(date_from AS DATE), CAST(date_to AS DATE), INTERVAL 1 DAY)) AS d FROM leaves WHERE state = 'validate')
            WHERE isodow(d) <= 5),
per AS (SELECT e.department_name, CAST(date_trunc('month', ld.d) AS DATE) AS month, sum(v) AS days FROM ld JOIN employees e ON e.id = ld.employee_id GROUP BY 1, 2),
grid AS (SELECT DISTINCT e.department_name, m.month FROM employees e, (SELECT CAST(unnest(generate_series(date_trunc('month', $as_of) - INTERVAL (5) MONTH, date_trunc('month', $as_of), INTERVAL 1 MONTH)) AS DATE) AS month) m)
SELECT g.department_name, g.month, CAST(coalesce(per.days, 0) AS DECIMAL(18,4)) AS days
FROM grid g LEFT JOIN per ON per.department_name = g.department_name AND per.month = g.month
