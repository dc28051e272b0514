-- workforce snapshot: plain-SQL statement of the report.
WITH e AS (SELECT * FROM employees WHERE joining_date <= $as_of AND (resign_date IS NULL OR resign_date > $as_of)),
per AS (SELECT department_name, count(*) AS headcount,
          avg(year($as_of) - year(birthday) - CASE WHEN month($as_of) < month(birthday) OR (month($as_of) = month(birthday) AND day($as_of) < day(birthday)) THEN 1 ELSE 0 END) AS avg_age_years,
          avg(date_diff('day', contract_start, $as_of)) AS avg_tenure_days,
          count(*) FILTER (WHERE date_diff('day', joining_date, $as_of) < 90) AS new_hires FROM e GROUP BY department_name),
lc AS (SELECT e.department_name,
          count(*) FILTER (WHERE l.state IN ('confirm', 'validate1')) AS p,
          count(*) FILTER (WHERE l.state = 'validate' AND CAST(l.date_from AS DATE) <= $as_of AND CAST(l.date_to AS DATE) >= $as_of) AS t,
          count(*) FILTER (WHERE l.state = 'validate' AND CAST(l.date_from AS DATE) <= last_day($as_of) AND CAST(l.date_to AS DATE) >= date_trunc('month', $as_of)) AS m
       FROM leaves l JOIN e ON e.id = l.employee_id GROUP BY e.department_name)
SELECT per.department_name, per.headcount, CAST(per.avg_age_years AS DOUBLE) AS avg_age_years, CAST(per.avg_tenure_days AS DOUBLE) AS avg_tenure_days,
  per.new_hires, coalesce(lc.p, 0) AS leave_pending, coalesce(lc.t, 0) AS on_leave_today, coalesce(lc.m, 0) AS leave_this_month
FROM per LEFT JOIN lc ON lc.department_name = per.department_name
