-- worked days: plain-SQL statement of the report.
WITH ac AS (SELECT id AS employee_id, contract_id, company_id, wage, greatest($pay_from, contract_start) AS slip_from,
        least($pay_to, coalesce(contract_end, $pay_to)) AS slip_to FROM employees
      WHERE contract_state = 'open' AND contract_id IS NOT NULL AND contract_start <= $pay_to
        AND (contract_end IS NULL OR contract_end >= $pay_from)),
wd AS (SELECT employee_id, count(*) AS n FROM (SELECT employee_id, unnest(generate_series(slip_from, slip_to, INTERVAL 1 DAY)) AS d FROM ac)
       WHERE isodow(d) <= 5 GROUP BY employee_id),
ld AS (SELECT l.employee_id, l.leave_type, CAST(d AS DATE) AS d, CASE WHEN number_of_days < 1 THEN number_of_days ELSE 1 END AS v
       FROM (SELECT *, unnest(generate_series(CAST(date_from AS DATE), CAST(date_to AS DATE), INTERVAL 1 DAY)) AS d FROM leaves WHERE state = 'validate') l
       JOIN ac ON ac.employee_id = l.employee_id WHERE isodow(d) <= 5 AND CAST(d AS DATE) BETWEEN ac.slip_from AND ac.slip_to),
pd AS (SELECT employee_id, d, least(1, sum(v)) AS v FROM ld GROUP BY 1, 2),
pt AS (SELECT employee_id, leave_type, d, least(1, sum(v)) AS v FROM ld GROUP BY 1, 2, 3),
r AS (SELECT wd.employee_id, 'WORK100' AS code, wd.n - coalesce((SELECT sum(v) FROM pd WHERE pd.employee_id = wd.employee_id), 0) AS days FROM wd
      UNION ALL SELECT employee_id, leave_type, sum(v) FROM pt GROUP BY 1, 2)
SELECT employee_id, code, CAST(days AS DECIMAL(18,4)) AS days, CAST(days * $hours_per_day AS DECIMAL(18,4)) AS hours FROM r
