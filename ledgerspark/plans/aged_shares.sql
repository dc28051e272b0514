-- aged shares: plain-SQL statement of the report.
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
o AS (SELECT *, CASE WHEN due_date IS NULL OR date_diff('day', due_date, $as_of) <= 0 THEN 'current'
  WHEN date_diff('day', due_date, $as_of) <= 30 THEN 'age_1_30' WHEN date_diff('day', due_date, $as_of) <= 60 THEN 'age_31_60'
  WHEN date_diff('day', due_date, $as_of) <= 90 THEN 'age_61_90' WHEN date_diff('day', due_date, $as_of) <= 120 THEN 'age_91_120'
  ELSE 'older' END AS bucket FROM r WHERE residual <> 0),
g AS (SELECT company_id, account_id, sum(residual) AS total, coalesce(sum(residual) FILTER (WHERE bucket = 'current'), 0) AS current, coalesce(sum(residual) FILTER (WHERE bucket = 'age_1_30'), 0) AS age_1_30, coalesce(sum(residual) FILTER (WHERE bucket = 'age_31_60'), 0) AS age_31_60, coalesce(sum(residual) FILTER (WHERE bucket = 'age_61_90'), 0) AS age_61_90, coalesce(sum(residual) FILTER (WHERE bucket = 'age_91_120'), 0) AS age_91_120, coalesce(sum(residual) FILTER (WHERE bucket = 'older'), 0) AS older
      FROM o GROUP BY company_id, account_id)
SELECT company_id, account_id, CAST(total AS DECIMAL(18,2)) AS total,
  CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * current / total, 2)) END AS DECIMAL(18,2)) AS current, CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * age_1_30 / total, 2)) END AS DECIMAL(18,2)) AS age_1_30, CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * age_31_60 / total, 2)) END AS DECIMAL(18,2)) AS age_31_60, CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * age_61_90 / total, 2)) END AS DECIMAL(18,2)) AS age_61_90, CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * age_91_120 / total, 2)) END AS DECIMAL(18,2)) AS age_91_120, CAST(CASE WHEN abs(total) <= 0.01 THEN 0 ELSE abs(round(100 * older / total, 2)) END AS DECIMAL(18,2)) AS older
FROM g
