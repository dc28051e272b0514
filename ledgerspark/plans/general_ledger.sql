-- general ledger: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
lines AS (SELECT l.*, a.include_initial_balance AS iib FROM pl l JOIN accounts a ON a.id = l.account_id),
op AS (SELECT account_id, sum(debit - credit) AS ob FROM lines
       WHERE date < $date_from AND (iib OR date >= $fy_start) GROUP BY account_id)
SELECT l.id, l.account_id, l.company_id, l.date, l.move_id, l.move_name, l.partner_id, l.name, l.debit, l.credit,
  CAST(coalesce(op.ob, 0) AS DECIMAL(18,2)) AS initial_balance,
  CAST(coalesce(op.ob, 0) + sum(l.debit - l.credit) OVER (PARTITION BY l.account_id ORDER BY l.date, l.move_id, l.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumul_balance
FROM lines l LEFT JOIN op ON op.account_id = l.account_id
WHERE l.date BETWEEN $date_from AND $date_to
