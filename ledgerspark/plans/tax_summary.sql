-- tax summary: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT * FROM cur WHERE state = 'posted' AND date BETWEEN $date_from AND $date_to),
eff AS (
  SELECT id AS tax_id, id AS eff FROM taxes WHERE amount_type <> 'group'
  UNION ALL
  SELECT g.id, c.id FROM taxes g JOIN taxes c ON c.parent_id = g.id WHERE g.amount_type = 'group'
),
base AS (SELECT DISTINCT x.id, e.eff AS tax_id, x.debit - x.credit AS b FROM (SELECT id, debit, credit, unnest(tax_ids) AS t FROM l) x
         JOIN eff e ON e.tax_id = x.t),
agg AS (SELECT tax_id, sum(net) AS net, sum(tax) AS tax FROM (
  SELECT tax_id, b AS net, 0 AS tax FROM base
  UNION ALL SELECT tax_line_id, 0, debit - credit FROM l WHERE tax_line_id IS NOT NULL) GROUP BY tax_id)
SELECT a.tax_id, CASE WHEN t.parent_id IS NOT NULL THEN p.type_tax_use ELSE t.type_tax_use END AS use,
  CAST(abs(a.net) AS DECIMAL(18,2)) AS net, CAST(abs(a.tax) AS DECIMAL(18,2)) AS tax
FROM agg a JOIN taxes t ON t.id = a.tax_id AND t.amount_type <> 'group' LEFT JOIN taxes p ON p.id = t.parent_id
WHERE a.tax <> 0
