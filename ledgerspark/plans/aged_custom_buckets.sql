-- aged custom buckets: plain-SQL statement of the report.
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
  WHERE l.state = 'posted' AND l.date <= $as_of 
),
lim AS (SELECT * FROM (VALUES $age_limits) v(lower, upper_limit)),
o AS (SELECT *, date_diff('day', due_date, $as_of) AS days FROM r WHERE residual <> 0)
SELECT o.company_id, o.account_id, o.partner_id, CAST(lim.upper_limit AS INTEGER) AS upper_limit, CAST(sum(o.residual) AS DECIMAL(18,2)) AS amount
FROM o JOIN lim ON o.days > lim.lower AND o.days <= lim.upper_limit
GROUP BY 1, 2, 3, 4 HAVING sum(o.residual) <> 0
