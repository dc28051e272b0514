-- cash flow statement: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
sec AS (SELECT * FROM (VALUES
  ('asset_receivable', 'operating'), ('liability_payable', 'operating'), ('asset_current', 'operating'),
  ('asset_prepayments', 'operating'), ('liability_current', 'operating'), ('liability_credit_card', 'operating'),
  ('income', 'operating'), ('income_other', 'operating'), ('expense', 'operating'), ('expense_depreciation', 'operating'),
  ('expense_direct_cost', 'operating'), ('asset_non_current', 'investing'), ('asset_fixed', 'investing'),
  ('liability_non_current', 'financing'), ('equity', 'financing')) v(account_type, section)),
l AS (SELECT c.move_id, a.company_id, a.account_type, coalesce(s.section, 'operating') AS section, c.debit, c.credit
      FROM cur c JOIN accounts a ON a.id = c.account_id LEFT JOIN sec s ON s.account_type = a.account_type
      WHERE c.state = 'posted' AND c.date BETWEEN $date_from AND $date_to)
SELECT company_id, section, CAST(sum(credit) AS DECIMAL(18,2)) AS cash_in, CAST(-sum(debit) AS DECIMAL(18,2)) AS cash_out, CAST(sum(credit) - sum(debit) AS DECIMAL(18,2)) AS net
FROM l WHERE account_type <> 'asset_cash' AND move_id IN (SELECT move_id FROM l WHERE account_type = 'asset_cash')
GROUP BY company_id, section
