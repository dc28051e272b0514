-- tax comparison: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
per AS (SELECT * FROM (VALUES $cmp_periods) v(period_index, s, e)),
l AS (SELECT * FROM cur WHERE state = 'posted'),
x AS (SELECT p.period_index, t.id AS tax_id, t.amount, sum(b.debit + b.credit) AS net
      FROM (SELECT DISTINCT id, date, debit, credit, unnest(tax_ids) AS tid FROM l) b
      JOIN taxes t ON t.id = b.tid AND t.amount_type = 'percent'
      JOIN per p ON b.date BETWEEN p.s AND p.e GROUP BY 1, 2, 3),
grid AS (SELECT DISTINCT x.tax_id, x.amount, p.period_index FROM x, per p)
SELECT g.tax_id, CAST(g.period_index AS INTEGER) AS period_index, CAST(coalesce(x.net, 0) AS DECIMAL(18,2)) AS net,
  CAST(round(coalesce(x.net, 0) * g.amount / 100, 2) AS DECIMAL(18,2)) AS tax
FROM grid g LEFT JOIN x ON x.tax_id = g.tax_id AND x.period_index = g.period_index
