-- balance sheet: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
l AS (SELECT l.debit - l.credit AS b, a.account_type AS t, a.company_id FROM pl l JOIN accounts a ON a.id = l.account_id WHERE l.date <= $as_of),
g AS (SELECT company_id,
  coalesce(sum(b) FILTER (WHERE t IN ('asset_receivable', 'asset_cash', 'asset_current', 'asset_prepayments')), 0) AS ca,
  coalesce(sum(b) FILTER (WHERE t IN ('asset_non_current', 'asset_fixed')), 0) AS nca,
  -coalesce(sum(b) FILTER (WHERE t IN ('liability_current', 'liability_payable', 'liability_credit_card')), 0) AS cl,
  coalesce(sum(b) FILTER (WHERE t = 'liability_non_current'), 0) AS ncl,
  coalesce(sum(b) FILTER (WHERE t IN ('equity', 'equity_unaffected')), 0) AS eq,
  coalesce(sum(b) FILTER (WHERE t IN ('income', 'income_other', 'expense', 'expense_direct_cost', 'expense_depreciation')), 0) AS pl
  FROM l GROUP BY company_id)
SELECT company_id, CAST(ca AS DECIMAL(18,2)) AS current_assets, CAST(ca + nca AS DECIMAL(18,2)) AS total_assets, CAST(cl AS DECIMAL(18,2)) AS current_liabilities,
  CAST(cl - ncl AS DECIMAL(18,2)) AS total_liabilities, CAST(-eq - pl AS DECIMAL(18,2)) AS equity FROM g
