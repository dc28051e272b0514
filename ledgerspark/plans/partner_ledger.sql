-- partner ledger: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
l AS (SELECT l.* FROM pl l JOIN accounts a ON a.id = l.account_id AND a.account_type IN ('asset_receivable', 'liability_payable')
      WHERE l.partner_id IS NOT NULL AND l.date BETWEEN $date_from AND $date_to)
SELECT id, partner_id, account_id, date, move_name, debit, credit,
  CAST(sum(debit - credit) OVER (PARTITION BY partner_id ORDER BY date, move_id, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS progress,
  CAST(sum(debit) OVER (PARTITION BY partner_id) AS DECIMAL(18,2)) AS partner_debit, CAST(sum(credit) OVER (PARTITION BY partner_id) AS DECIMAL(18,2)) AS partner_credit,
  CAST(sum(debit - credit) OVER (PARTITION BY partner_id) AS DECIMAL(18,2)) AS partner_balance
FROM l
