-- assets from bills: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
a AS (SELECT l.id AS asset_id, l.company_id, l.product_id, l.date AS acquired, CAST(l.debit - l.credit AS DECIMAL(18,2)) AS value,
        p.asset_method AS method, p.asset_method_number AS number, p.asset_method_period AS period,
        coalesce(p.asset_prorata, false) AS prorata, p.asset_factor AS factor
      FROM cur l JOIN products p ON p.id = l.product_id AND p.asset_method IS NOT NULL
      WHERE l.move_type = 'in_invoice' AND l.state = 'posted' AND l.display_type = 'product' AND l.debit - l.credit > 0)
SELECT * FROM a
