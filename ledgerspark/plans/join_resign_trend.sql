-- join resign trend: plain-SQL statement of the report.
SELECT m.month, (SELECT count(*) FROM employees WHERE date_trunc('month', joining_date) = m.month) AS joined,
  (SELECT count(*) FROM employees WHERE date_trunc('month', resign_date) = m.month) AS resigned
FROM (SELECT CAST(unnest(generate_series(date_trunc('month', $as_of) - INTERVAL (11) MONTH, date_trunc('month', $as_of), INTERVAL 1 MONTH)) AS DATE) AS month) m
