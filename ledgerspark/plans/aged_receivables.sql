-- Aged receivables per company, account and partner at the reporting date.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn
                 FROM journal_lines) WHERE rn = 1
), m AS (
  SELECT id, sum(a) AS a FROM (
    SELECT debit_move_id AS id, -amount AS a FROM matches WHERE max_date <= $as_of
    UNION ALL
    SELECT credit_move_id AS id, amount AS a FROM matches WHERE max_date <= $as_of) GROUP BY id
), items AS (
  SELECT l.company_id, l.account_id, l.partner_id, l.due_date,
         l.debit - l.credit + coalesce(m.a, 0) AS residual
  FROM cur l JOIN accounts ac ON ac.id = l.account_id AND ac.account_type = 'asset_receivable'
  LEFT JOIN m ON m.id = l.id
  WHERE l.state = 'posted' AND l.date <= $as_of
), b AS (
  SELECT *, CASE WHEN due_date IS NULL OR date_diff('day', due_date, $as_of) <= 0 THEN 'current'
                 WHEN date_diff('day', due_date, $as_of) <= 30 THEN 'age_1_30'
                 WHEN date_diff('day', due_date, $as_of) <= 60 THEN 'age_31_60'
                 WHEN date_diff('day', due_date, $as_of) <= 90 THEN 'age_61_90'
                 WHEN date_diff('day', due_date, $as_of) <= 120 THEN 'age_91_120'
                 ELSE 'older' END AS bucket
  FROM items WHERE residual <> 0
)
SELECT company_id, account_id, partner_id,
       CAST(sum(residual) AS DECIMAL(18,2)) AS residual,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'current'), 0) AS DECIMAL(18,2)) AS current,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'age_1_30'), 0) AS DECIMAL(18,2)) AS age_1_30,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'age_31_60'), 0) AS DECIMAL(18,2)) AS age_31_60,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'age_61_90'), 0) AS DECIMAL(18,2)) AS age_61_90,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'age_91_120'), 0) AS DECIMAL(18,2)) AS age_91_120,
       CAST(coalesce(sum(residual) FILTER (WHERE bucket = 'older'), 0) AS DECIMAL(18,2)) AS older
FROM b GROUP BY company_id, account_id, partner_id
