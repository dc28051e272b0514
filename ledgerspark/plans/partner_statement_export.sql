-- partner statement export: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
m AS (SELECT id, sum(a) AS a FROM (
  SELECT debit_move_id AS id, -amount AS a FROM matches UNION ALL SELECT credit_move_id, amount FROM matches) GROUP BY id),
pt AS (SELECT c.*, abs(c.debit - c.credit) AS total, abs(c.debit - c.credit + coalesce(m.a, 0)) AS res
       FROM cur c LEFT JOIN m ON m.id = c.id
       WHERE c.move_type IN ('out_invoice', 'out_refund') AND c.state IN ('draft', 'posted') AND c.display_type = 'payment_term'
         AND c.date BETWEEN $date_from AND $date_to)
SELECT partner_id, move_id, move_name, move_type, date, due_date,
  CAST(CASE WHEN move_type = 'out_refund' THEN 0 ELSE total END AS DECIMAL(18,2)) AS debit,
  CAST(CASE WHEN move_type = 'out_refund' THEN total ELSE 0 END AS DECIMAL(18,2)) AS credit,
  CAST(res AS DECIMAL(18,2)) AS residual, CAST(total - res AS DECIMAL(18,2)) AS paid
FROM pt
