-- account totals: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
g AS (SELECT account_id, sum(debit) AS dr, sum(credit) AS cr, count(*) AS n FROM pl
      WHERE date BETWEEN $date_from AND $date_to GROUP BY account_id)
SELECT a.company_id, a.id AS account_id, a.code, a.name, CAST(coalesce(g.dr, 0) AS DECIMAL(18,2)) AS debit, CAST(coalesce(g.cr, 0) AS DECIMAL(18,2)) AS credit,
  CAST(coalesce(g.dr, 0) - coalesce(g.cr, 0) AS DECIMAL(18,2)) AS balance
FROM accounts a JOIN g ON g.account_id = a.id WHERE g.n > 0
