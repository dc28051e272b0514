-- employee activity: plain-SQL statement of the report.
WITH lv AS (SELECT employee_id, count(*) AS n, count(*) FILTER (WHERE state IN ('confirm', 'validate1')) AS p,
              sum(number_of_days) FILTER (WHERE state = 'validate' AND year(date_from) = year($as_of)) AS d,
              max(CAST(date_to AS DATE)) FILTER (WHERE state = 'validate' AND CAST(date_to AS DATE) <= $as_of) AS last_end
            FROM leaves GROUP BY employee_id),
b AS (SELECT id, department_name, active, birthday, CAST(birthday + to_years(CAST(year($as_of) - year(birthday) AS INTEGER)) AS DATE) AS ty,
        CAST(birthday + to_years(CAST(year($as_of) + 1 - year(birthday) AS INTEGER)) AS DATE) AS following FROM employees),
n AS (SELECT *, CASE WHEN ty >= $as_of THEN ty ELSE following END AS nb FROM b)
SELECT n.id AS employee_id, n.department_name, n.active, coalesce(lv.n, 0) AS leave_requests, coalesce(lv.p, 0) AS leave_pending,
  CAST(coalesce(lv.d, 0) AS DECIMAL(18,4)) AS leave_days_this_year, lv.last_end AS last_leave_end, n.nb AS next_birthday,
  CAST(date_diff('day', $as_of, n.nb) AS INTEGER) AS days_to_birthday, coalesce(date_diff('day', $as_of, n.nb) <= 30, false) AS upcoming_birthday
FROM n LEFT JOIN lv ON lv.employee_id = n.id
