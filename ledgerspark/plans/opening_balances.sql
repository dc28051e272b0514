-- opening balances: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL)
SELECT a.company_id, l.account_id, CAST(sum(l.debit - l.credit) AS DECIMAL(18,2)) AS opening
FROM pl l JOIN accounts a ON a.id = l.account_id
WHERE l.date < $date_from AND (a.include_initial_balance OR l.date >= $fy_start)
GROUP BY a.company_id, l.account_id
