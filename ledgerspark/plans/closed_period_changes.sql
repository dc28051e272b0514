-- closed months that changed: plain-SQL statement of the report.
WITH months AS (
  SELECT DISTINCT date_trunc('month', date) AS month, (date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL ($close_days) DAY) AS closing FROM journal_lines
), closed AS (
  SELECT m.month, l.* FROM months m, LATERAL (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines WHERE write_date < m.closing)
    WHERE rn = 1 AND state = 'posted' AND account_id IS NOT NULL AND date_trunc('month', date) = m.month) l
), cur AS (
  SELECT date_trunc('month', date) AS month, * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines)
  WHERE rn = 1 AND state = 'posted' AND account_id IS NOT NULL
), a AS (SELECT company_id, account_id, month, sum(debit) AS d, sum(credit) AS c, count(*) AS n FROM closed GROUP BY ALL),
b AS (SELECT company_id, account_id, month, sum(debit) AS d, sum(credit) AS c, count(*) AS n FROM cur GROUP BY ALL)
SELECT company_id, account_id, CAST(month AS DATE) AS month, coalesce(a.d, 0) AS debit_closed, coalesce(a.c, 0) AS credit_closed,
       coalesce(b.d, 0) AS debit_now, coalesce(b.c, 0) AS credit_now, coalesce(a.n, 0) AS lines_closed, coalesce(b.n, 0) AS lines_now
FROM a FULL JOIN b USING (company_id, account_id, month)
WHERE coalesce(a.d, 0) <> coalesce(b.d, 0) OR coalesce(a.c, 0) <> coalesce(b.c, 0)
