-- deferred revenue: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), terms(categ_id, n, months) AS (VALUES $deferrals),
l AS (
  SELECT c.id AS line_id, c.company_id, c.credit - c.debit AS value, t.n, t.months,
         date_trunc('month', coalesce(c.invoice_date, c.date)) AS first,
         CAST((CAST((c.credit - c.debit) * 100 AS BIGINT) * 2 + t.n) // (2 * t.n) AS DECIMAL(18,2)) * 0.01 AS inst
  FROM cur c JOIN products p ON p.id = c.product_id JOIN terms t USING (categ_id)
  WHERE c.state = 'posted' AND c.move_type = 'out_invoice' AND c.display_type = 'product' AND c.credit > c.debit
),
s AS (SELECT *, unnest(generate_series(1, n)) AS k FROM l)
SELECT line_id, CAST(k AS INTEGER) AS instalment, company_id, CAST(first + INTERVAL ((k - 1) * months) MONTH AS DATE) AS period,
       CAST(CASE WHEN k = n THEN value - inst * (n - 1) ELSE inst END AS DECIMAL(18,2)) AS amount,
       CAST(CASE WHEN k = n THEN 0 ELSE value - inst * k END AS DECIMAL(18,2)) AS remaining,
       CAST(first + INTERVAL ((k - 1) * months) MONTH AS DATE) <= $as_of AS due
FROM s
