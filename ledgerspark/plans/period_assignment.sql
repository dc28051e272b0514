-- period assignment: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
)
SELECT id, date, CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
  CASE WHEN make_date(year(date), $fy_month, 1) <= date THEN make_date(year(date), $fy_month, 1)
       ELSE make_date(year(date) - 1, $fy_month, 1) END AS fy_start
FROM cur
