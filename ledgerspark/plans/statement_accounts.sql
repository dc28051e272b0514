-- accounts under the lines of the financial statement: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), nodes(node_id, name, level, sign, types) AS (VALUES
  (1, 'Balance Sheet', 0, 1, ['asset_receivable', 'asset_cash', 'asset_current', 'asset_non_current', 'asset_prepayments', 'asset_fixed',
     'liability_payable', 'liability_credit_card', 'liability_current', 'liability_non_current', 'equity', 'equity_unaffected',
     'income', 'income_other', 'expense_direct_cost', 'expense', 'expense_depreciation']),
  (2, 'Assets', 1, 1, ['asset_receivable', 'asset_cash', 'asset_current', 'asset_non_current', 'asset_prepayments', 'asset_fixed']),
  (3, 'Liabilities', 1, -1, ['liability_payable', 'liability_credit_card', 'liability_current', 'liability_non_current']),
  (4, 'Equity', 1, -1, ['equity', 'equity_unaffected', 'income', 'income_other', 'expense_direct_cost', 'expense', 'expense_depreciation']),
  (5, 'Capital and reserves', 2, -1, ['equity', 'equity_unaffected']),
  (6, 'Current year result', 2, -1, ['income', 'income_other', 'expense_direct_cost', 'expense', 'expense_depreciation']),
  (10, 'Profit and Loss', 0, -1, ['income', 'income_other', 'expense_direct_cost', 'expense', 'expense_depreciation']),
  (11, 'Income', 1, -1, ['income', 'income_other']),
  (12, 'Cost of revenue', 1, -1, ['expense_direct_cost']),
  (13, 'Expenses', 1, -1, ['expense', 'expense_depreciation'])
), periods AS (SELECT * FROM (VALUES $cmp_periods) p(k, lo, hi) WHERE k < 2),
b AS (
  SELECT a.company_id, a.id AS account_id, a.code, a.name AS account_name, a.account_type,
    coalesce(sum(l.debit - l.credit) FILTER (WHERE p.k = 0), 0) AS bal, coalesce(sum(l.debit - l.credit) FILTER (WHERE p.k = 1), 0) AS cmp
  FROM cur l JOIN accounts a ON a.id = l.account_id
  JOIN periods p ON l.date <= p.hi AND (a.include_initial_balance OR l.date >= p.lo)
  WHERE l.state = 'posted' GROUP BY ALL
)
SELECT company_id, node_id, n.name, level, account_id, code, account_name,
  CAST(bal * sign AS DECIMAL(18,2)) AS balance, CAST(cmp * sign AS DECIMAL(18,2)) AS comparison
FROM b JOIN nodes n ON list_contains(n.types, b.account_type) WHERE bal <> 0 OR cmp <> 0
