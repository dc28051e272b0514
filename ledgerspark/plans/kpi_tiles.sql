-- kpi tiles: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
r AS (SELECT * FROM cur WHERE CAST(create_date AS DATE) BETWEEN $date_from AND $date_to AND company_id IN (1, 2, 3)),
comp AS (SELECT * FROM (VALUES (1), (2), (3)) v(company_id)),
g AS (SELECT company_id,
   sum(credit) FILTER (WHERE move_type = 'out_invoice' AND display_type = 'product' AND state = 'posted') AS invoiced_revenue,
   avg(credit) FILTER (WHERE move_type = 'out_invoice' AND display_type = 'product') AS avg_invoice_line,
   count(*) FILTER (WHERE state = 'draft') AS draft_lines,
   sum(debit) FILTER (WHERE move_type = 'in_invoice' AND display_type = 'product' AND state = 'posted') AS purchases
 FROM r GROUP BY company_id),
t AS (
  SELECT 'invoiced_revenue' AS tile_id, c.company_id, CAST(coalesce(g.invoiced_revenue, 0) AS DECIMAL(38,6)) AS value FROM comp c LEFT JOIN g USING (company_id)
  UNION ALL SELECT 'avg_invoice_line', c.company_id, CAST(coalesce(g.avg_invoice_line, 0) AS DECIMAL(38,6)) FROM comp c LEFT JOIN g USING (company_id)
  UNION ALL SELECT 'draft_lines', c.company_id, CAST(coalesce(g.draft_lines, 0) AS DECIMAL(38,6)) FROM comp c LEFT JOIN g USING (company_id)
  UNION ALL SELECT 'purchases', c.company_id, CAST(coalesce(g.purchases, 0) AS DECIMAL(38,6)) FROM comp c LEFT JOIN g USING (company_id)),
k AS (SELECT *, CASE WHEN abs(value) >= 1e15 THEN 5 WHEN abs(value) >= 1e12 THEN 4 WHEN abs(value) >= 1e9 THEN 3
                     WHEN abs(value) >= 1e6 THEN 2 WHEN abs(value) >= 1e3 THEN 1 ELSE 0 END AS k FROM t)
SELECT tile_id, company_id, value,
  CAST(CAST(round(value / CAST(pow(1000, k) AS DECIMAL(38,0)), 2) AS DECIMAL(38,2)) AS VARCHAR) || ['', 'K', 'M', 'G', 'T', 'P'][k + 1] AS label
FROM k
