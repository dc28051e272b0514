-- day book: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL)
SELECT company_id, date, count(*) AS line_count, CAST(sum(debit) AS DECIMAL(18,2)) AS debit, CAST(sum(credit) AS DECIMAL(18,2)) AS credit, CAST(sum(debit) - sum(credit) AS DECIMAL(18,2)) AS balance
FROM pl WHERE date BETWEEN $date_from AND $date_to GROUP BY company_id, date
