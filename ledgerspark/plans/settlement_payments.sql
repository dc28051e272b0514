-- settlement payments: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), m AS (
  SELECT id, sum(a) AS a FROM (
    SELECT debit_move_id AS id, -amount AS a FROM matches UNION ALL SELECT credit_move_id, amount FROM matches) GROUP BY id
),
pt AS (SELECT c.*, c.debit - c.credit + coalesce(m.a, 0) AS residual FROM cur c LEFT JOIN m ON m.id = c.id
       WHERE c.move_type = 'out_invoice' AND c.state = 'posted' AND c.display_type = 'payment_term')
SELECT 'PAY-' || CAST(move_id AS VARCHAR) AS payment_key, move_id, partner_id, company_id, currency, CAST(residual AS DECIMAL(18,2)) AS amount
FROM pt WHERE residual > 0
