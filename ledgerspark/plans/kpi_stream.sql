-- kpi stream: versions written per company and day of writing, exact repeats once.
WITH r AS (SELECT DISTINCT id, company_id, debit, credit, write_date FROM journal_lines)
SELECT company_id, CAST(date_trunc('day', write_date AT TIME ZONE 'UTC') AS DATE) AS window_start, count(*) AS rows,
  CAST(sum(debit) AS DECIMAL(18,2)) AS debit, CAST(sum(credit) AS DECIMAL(18,2)) AS credit
FROM r GROUP BY 1, 2
