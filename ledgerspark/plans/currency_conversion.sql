-- currency conversion: plain-SQL statement of the report (as-of joins on implied daily rates).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), same AS (
  SELECT company_id, currency, count(*) AS n FROM cur WHERE amount_currency = debit - credit AND debit - credit <> 0 GROUP BY 1, 2
), cc AS (
  SELECT company_id, arg_max(currency, n * 1000 + 0) AS company_currency FROM (
    SELECT company_id, currency, n, row_number() OVER (PARTITION BY company_id ORDER BY n DESC, currency DESC) AS r FROM same) WHERE r = 1 GROUP BY 1
), fx AS (
  SELECT l.currency AS from_currency, cc.company_currency AS to_currency, l.date,
         CAST((CAST(sum(abs(l.debit - l.credit)) * 100 AS HUGEINT) * 200000000 + CAST(sum(abs(l.amount_currency)) * 100 AS HUGEINT))
              // (2 * CAST(sum(abs(l.amount_currency)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.00000001 AS rate
  FROM cur l JOIN cc ON cc.company_id = l.company_id
  WHERE l.state = 'posted' AND l.amount_currency <> 0 AND l.currency <> cc.company_currency
    AND sign(l.debit - l.credit) = sign(l.amount_currency)
  GROUP BY 1, 2, 3 HAVING sum(abs(l.amount_currency)) <> 0
), r AS (SELECT * FROM fx WHERE rate > 0),
lines AS (SELECT id, company_id, date, currency, amount_currency FROM cur WHERE state = 'posted'),
d AS (SELECT l.id, r.rate FROM lines l ASOF JOIN (SELECT * FROM r WHERE to_currency = 'EUR') r
      ON r.from_currency = l.currency AND l.date >= r.date),
legs AS (SELECT l.id, r.to_currency AS via, r.rate AS ra FROM lines l ASOF JOIN (SELECT * FROM r WHERE to_currency <> 'EUR') r
         ON r.from_currency = l.currency AND l.date >= r.date),
tri AS (SELECT g.id, min(g.ra * e.rate) AS rate FROM legs g JOIN lines l ON l.id = g.id
        ASOF JOIN (SELECT * FROM r WHERE to_currency = 'EUR') e ON e.from_currency = g.via AND l.date >= e.date GROUP BY g.id),
x AS (SELECT l.*, CASE WHEN l.currency = 'EUR' THEN 1 ELSE coalesce(d.rate, tri.rate) END AS rate
      FROM lines l LEFT JOIN d ON d.id = l.id LEFT JOIN tri ON tri.id = l.id)
SELECT id, company_id, date, currency, amount_currency, CAST(rate AS DECIMAL(18,8)) AS rate,
  CAST(round(amount_currency * CAST(rate AS DECIMAL(18,8)), 2) AS DECIMAL(18,2)) AS amount_reporting FROM x
