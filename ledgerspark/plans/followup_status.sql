-- followup status: plain-SQL statement of the report.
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
  WHERE l.state = 'posted' AND l.date <= $as_of AND l.partner_id IS NOT NULL AND l.due_date IS NOT NULL
),
g AS (SELECT partner_id, min(due_date) AS earliest_due, sum(residual) AS owed, bool_or(due_date < $as_of) AS od
      FROM r WHERE residual <> 0 GROUP BY partner_id)
SELECT partner_id, earliest_due, CAST(earliest_due + INTERVAL ($min_delay) DAY AS DATE) AS reminder, CAST(owed AS DECIMAL(18,2)) AS owed,
  CASE WHEN od AND earliest_due + INTERVAL ($min_delay) DAY > $as_of THEN 'with_overdue_invoices'
       WHEN owed > 0 AND earliest_due + INTERVAL ($min_delay) DAY <= $as_of THEN 'in_need_of_action'
       ELSE 'no_action_needed' END AS status
FROM g
