-- profit and loss: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
l AS (SELECT l.debit - l.credit AS b, a.account_type AS t, a.company_id, date_trunc('month', l.date) AS period
      FROM pl l JOIN accounts a ON a.id = l.account_id WHERE l.date BETWEEN $date_from AND $date_to),
g AS (SELECT company_id, period,
        -coalesce(sum(b) FILTER (WHERE t IN ('income', 'income_other')), 0) - coalesce(sum(b) FILTER (WHERE t = 'expense_direct_cost'), 0) AS inc,
        coalesce(sum(b) FILTER (WHERE t IN ('expense', 'expense_depreciation')), 0) AS exp
      FROM l GROUP BY 1, 2),
grid AS (SELECT c.company_id, CAST(m AS DATE) AS period FROM (SELECT DISTINCT company_id FROM accounts) c,
         unnest(generate_series(date_trunc('month', $date_from), date_trunc('month', $date_to), INTERVAL 1 MONTH)) t(m))
SELECT grid.company_id, grid.period, CAST(coalesce(inc, 0) AS DECIMAL(18,2)) AS income, CAST(coalesce(exp, 0) AS DECIMAL(18,2)) AS expense,
  CAST(coalesce(inc, 0) - coalesce(exp, 0) AS DECIMAL(18,2)) AS profit
FROM grid LEFT JOIN g ON g.company_id = grid.company_id AND g.period = grid.period
