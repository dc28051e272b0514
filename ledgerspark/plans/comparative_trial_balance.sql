-- comparative trial balance: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
per AS (SELECT * FROM (VALUES $cmp_periods) v(period_index, period_start, period_end)),
accs AS (SELECT account_id, coalesce(sum(debit - credit) FILTER (WHERE date < (SELECT min(period_start) FROM per)), 0) AS o
         FROM pl WHERE date <= $date_to GROUP BY account_id),
pp AS (SELECT p.period_index, l.account_id, sum(l.debit) AS dr, sum(l.credit) AS cr
       FROM pl l JOIN per p ON l.date BETWEEN p.period_start AND p.period_end GROUP BY p.period_index, l.account_id),
grid AS (SELECT a.account_id, a.o, p.period_index, p.period_start, p.period_end, coalesce(pp.dr, 0) AS dr, coalesce(pp.cr, 0) AS cr
         FROM accs a CROSS JOIN per p LEFT JOIN pp ON pp.account_id = a.account_id AND pp.period_index = p.period_index),
t AS (SELECT *, o + sum(dr - cr) OVER (PARTITION BY account_id) AS total FROM grid)
SELECT account_id, CAST(period_index AS INTEGER) AS period_index, CAST(period_start AS DATE) AS period_start,
  CAST(period_end AS DATE) AS period_end, CAST(dr AS DECIMAL(18,2)) AS debit, CAST(cr AS DECIMAL(18,2)) AS credit, CAST(o AS DECIMAL(18,2)) AS opening,
  CAST(CASE WHEN total > 0 THEN total ELSE 0 END AS DECIMAL(18,2)) AS closing_debit, CAST(CASE WHEN total < 0 THEN -total ELSE 0 END AS DECIMAL(18,2)) AS closing_credit
FROM t
