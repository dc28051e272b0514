-- tax grouped ledger: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
x AS (
  SELECT id, tax_line_id AS tax_id, account_id, date, move_id, debit, credit FROM pl WHERE tax_line_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, unnest(tax_ids) AS tax_id, account_id, date, move_id, debit, credit FROM pl
    WHERE tax_line_id IS NULL AND len(tax_ids) > 0
  UNION ALL
  SELECT id, NULL, account_id, date, move_id, debit, credit FROM pl
    WHERE tax_line_id IS NULL AND (tax_ids IS NULL OR len(tax_ids) = 0)
)
SELECT id, tax_id, account_id, date, move_id, debit, credit,
  CAST(sum(debit - credit) OVER (PARTITION BY account_id, tax_id ORDER BY date, move_id, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumul_balance
FROM x WHERE date BETWEEN $date_from AND $date_to
