-- aged by period: plain-SQL statement of the report.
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
  WHERE l.state = 'posted' AND l.date <= $as_of AND l.partner_id IS NOT NULL
),
o AS (SELECT *, date_diff('day', coalesce(due_date, date), $as_of) AS days FROM r),
p AS (SELECT *, CASE WHEN days <= 0 THEN 'not_due' ELSE 'p' || CAST(least(5, ceil(days / $period_length)) AS INTEGER) END AS per FROM o),
g AS (SELECT company_id, partner_id, coalesce(sum(residual) FILTER (WHERE per = 'not_due'), 0) AS not_due, coalesce(sum(residual) FILTER (WHERE per = 'p1'), 0) AS p1, coalesce(sum(residual) FILTER (WHERE per = 'p2'), 0) AS p2, coalesce(sum(residual) FILTER (WHERE per = 'p3'), 0) AS p3, coalesce(sum(residual) FILTER (WHERE per = 'p4'), 0) AS p4, coalesce(sum(residual) FILTER (WHERE per = 'p5'), 0) AS p5 FROM p GROUP BY 1, 2)
SELECT company_id, partner_id, CAST(not_due AS DECIMAL(18,2)) AS not_due, CAST(p1 AS DECIMAL(18,2)) AS p1, CAST(p2 AS DECIMAL(18,2)) AS p2, CAST(p3 AS DECIMAL(18,2)) AS p3, CAST(p4 AS DECIMAL(18,2)) AS p4, CAST(p5 AS DECIMAL(18,2)) AS p5, CAST(not_due + p1 + p2 + p3 + p4 + p5 AS DECIMAL(18,2)) AS total FROM g
WHERE not_due <> 0 OR p1 <> 0 OR p2 <> 0 OR p3 <> 0 OR p4 <> 0 OR p5 <> 0
