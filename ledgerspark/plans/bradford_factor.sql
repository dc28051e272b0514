-- bradford factor: plain-SQL statement of the report.
WITH g AS (SELECT employee_id, count(*) AS spells, sum(number_of_days) AS days FROM leaves
           WHERE state = 'validate' AND date_to <= $stock_end GROUP BY employee_id)
SELECT e.id AS employee_id, coalesce(g.spells, 0) AS spells, CAST(g.days AS DECIMAL(18,4)) AS days,
  CAST(g.spells * g.spells * g.days AS DECIMAL(18,4)) AS factor
FROM employees e LEFT JOIN g ON g.employee_id = e.id
