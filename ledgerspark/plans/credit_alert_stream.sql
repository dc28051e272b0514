-- credit alert stream: jobs of partners over their warning or blocking credit threshold.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), m AS (
  SELECT id, sum(a) AS a FROM (
    SELECT debit_move_id AS id, -amount AS a FROM matches WHERE max_date <= $as_of
    UNION ALL SELECT credit_move_id, amount FROM matches WHERE max_date <= $as_of) GROUP BY id
), r AS (
  SELECT l.partner_id, l.debit - l.credit + coalesce(m.a, 0) AS residual FROM cur l
  JOIN accounts a ON a.id = l.account_id AND a.account_type IN ('asset_receivable', 'liability_payable')
  LEFT JOIN m ON m.id = l.id WHERE l.state = 'posted' AND l.date <= $as_of AND l.partner_id IS NOT NULL
), g AS (SELECT partner_id, sum(residual) AS due FROM r GROUP BY partner_id),
x AS (SELECT p.id AS partner_id, CAST(coalesce(g.due, 0) AS DECIMAL(18,2)) AS due,
        CASE WHEN p.credit_blocking > 0 AND coalesce(g.due, 0) >= p.credit_blocking THEN 'blocked'
             WHEN p.credit_warning > 0 AND coalesce(g.due, 0) >= p.credit_warning THEN 'warning' ELSE 'ok' END AS status
      FROM partners p LEFT JOIN g ON g.partner_id = p.id WHERE p.credit_limit_active)
SELECT j.id AS job_id, j.partner_id, x.due, x.status FROM (SELECT DISTINCT id, partner_id FROM jobs) j
JOIN x ON x.partner_id = j.partner_id WHERE x.status IN ('warning', 'blocked')
