-- open items: plain-SQL statement of the report.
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
  WHERE l.state = 'posted' AND l.date <= $as_of 
),
o AS (SELECT id, account_id, partner_id, date, due_date, move_name,
        CASE WHEN ref IS NOT NULL AND name IS NOT NULL AND ref <> name THEN ref || ' - ' || name ELSE coalesce(ref, name) END AS label,
        debit - credit AS original, residual FROM r WHERE residual <> 0)
SELECT 'line' AS level, id, account_id, partner_id, date, due_date, move_name, label, CAST(original AS DECIMAL(18,2)) AS original, CAST(residual AS DECIMAL(18,2)) AS residual FROM o
UNION ALL
SELECT 'partner', NULL, account_id, partner_id, NULL, NULL, NULL, NULL, CAST(sum(original) AS DECIMAL(18,2)), CAST(sum(residual) AS DECIMAL(18,2)) FROM o GROUP BY account_id, partner_id
UNION ALL
SELECT 'account', NULL, account_id, NULL, NULL, NULL, NULL, NULL, CAST(sum(original) AS DECIMAL(18,2)), CAST(sum(residual) AS DECIMAL(18,2)) FROM o GROUP BY account_id
