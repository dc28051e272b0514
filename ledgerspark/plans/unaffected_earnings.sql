-- unaffected earnings: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL)
SELECT a.company_id, a.id AS account_id,
  CAST(coalesce((SELECT sum(l.debit - l.credit) FROM pl l JOIN accounts x ON x.id = l.account_id WHERE x.company_id = a.company_id AND NOT x.include_initial_balance AND l.date < $fy_start), 0) AS DECIMAL(18,2)) AS amount
FROM accounts a WHERE a.account_type = 'equity_unaffected'
