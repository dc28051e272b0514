-- centralized ledger: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL)
SELECT l.account_id, l.journal_id, CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month,
  least(last_day(min(l.date)), $date_to) AS date, CAST(sum(l.debit) AS DECIMAL(18,2)) AS debit, CAST(sum(l.credit) AS DECIMAL(18,2)) AS credit
FROM pl l JOIN accounts a ON a.id = l.account_id AND a.centralized
WHERE l.date BETWEEN $date_from AND $date_to
GROUP BY l.account_id, l.journal_id, year(l.date), month(l.date)
