-- dunning summary: plain-SQL statement of the report.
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
  FROM cur l JOIN accounts a ON a.id = l.account_id AND a.account_type IN ('asset_receivable')
  LEFT JOIN m ON m.id = l.id
  WHERE l.state = 'posted' AND l.date <= $as_of AND l.debit > 0
),
dl AS (SELECT id, partner_id, company_id, date, residual,
         CASE WHEN coalesce(due_date, date) <= $as_of - INTERVAL ($first_level_delay) DAY THEN CAST($first_level_id AS BIGINT) END AS level_id
       FROM r WHERE residual <> 0)
SELECT partner_id, company_id, min(date) AS first_date, max(date) AS last_date, max(level_id) AS max_level_id, CAST(sum(residual) AS DECIMAL(18,2)) AS balance
FROM dl WHERE partner_id IS NOT NULL GROUP BY partner_id, company_id
