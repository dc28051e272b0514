-- credit limit check: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), m AS (
  SELECT id, sum(a) AS a, sum(ac) AS ac FROM (
    SELECT debit_move_id AS id, -amount AS a, -debit_amount_currency AS ac FROM matches WHERE max_date <= $as_of
    UNION ALL
    SELECT credit_move_id AS id, amount AS a, credit_amount_currency AS ac FROM matches WHERE max_date <= $as_of) GROUP BY id
),
r AS (
  SELECT l.*, a.account_type, l.debit - l.credit + coalesce(m.a, 0) AS residual,
         l.amount_currency + coalesce(m.ac, 0) AS residual_currency
  FROM cur l JOIN accounts a ON a.id = l.account_id AND a.account_type IN ('asset_receivable', 'liability_payable')
  LEFT JOIN m ON m.id = l.id
  WHERE l.state = 'posted' AND l.date <= $as_of AND l.partner_id IS NOT NULL
),
g AS (SELECT partner_id, sum(residual) AS due FROM r GROUP BY partner_id),
j AS (SELECT p.id AS partner_id, CAST(coalesce(g.due, 0) AS DECIMAL(18,2)) AS due, p.credit_warning, p.credit_blocking
      FROM partners p LEFT JOIN g ON g.partner_id = p.id WHERE p.credit_limit_active)
SELECT partner_id, due, CASE WHEN credit_blocking > 0 AND due >= credit_blocking THEN 'blocked'
  WHEN credit_warning > 0 AND due >= credit_warning THEN 'warning' ELSE 'ok' END AS status FROM j
