-- account group rollup: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
lines AS (SELECT l.*, a.include_initial_balance AS iib FROM pl l JOIN accounts a ON a.id = l.account_id WHERE l.date <= $date_to),
per_acc AS (
  SELECT account_id,
    coalesce(sum(debit - credit) FILTER (WHERE date < $date_from AND (iib OR date >= $fy_start)), 0) AS opening,
    coalesce(sum(debit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS debit,
    coalesce(sum(credit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS credit
  FROM lines GROUP BY account_id
),
ue AS (
  SELECT a.id AS account_id, coalesce((SELECT sum(l.debit - l.credit) FROM lines l JOIN accounts x ON x.id = l.account_id
      WHERE x.company_id = a.company_id AND NOT l.iib AND l.date < $fy_start), 0) AS opening, 0 AS debit, 0 AS credit
  FROM accounts a WHERE a.account_type = 'equity_unaffected'
),
tb AS (SELECT account_id, sum(opening) AS opening, sum(debit) AS debit, sum(credit) AS credit
       FROM (SELECT * FROM per_acc UNION ALL SELECT * FROM ue) GROUP BY account_id)
,
tba AS (SELECT a.company_id, a.code, tb.opening, tb.debit, tb.credit, tb.opening + tb.debit - tb.credit AS closing
        FROM tb JOIN accounts a ON a.id = tb.account_id),
px AS (SELECT DISTINCT company_id, left(code, n) AS prefix FROM accounts, (VALUES (1), (2), (3)) v(n))
SELECT px.company_id, px.prefix, CAST(length(px.prefix) - 1 AS INTEGER) AS level,
  CAST(sum(t.opening) AS DECIMAL(18,2)) AS opening, CAST(sum(t.debit) AS DECIMAL(18,2)) AS debit, CAST(sum(t.credit) AS DECIMAL(18,2)) AS credit, CAST(sum(t.closing) AS DECIMAL(18,2)) AS closing
FROM px JOIN tba t ON t.company_id = px.company_id AND starts_with(t.code, px.prefix)
GROUP BY px.company_id, px.prefix
HAVING sum(t.opening) <> 0 OR sum(t.debit) <> 0 OR sum(t.credit) <> 0 OR sum(t.closing) <> 0
