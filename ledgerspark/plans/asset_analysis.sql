-- asset analysis: plain-SQL statement of the report.
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
a AS (SELECT l.id AS asset_id, l.company_id, l.product_id, l.date AS acquired, CAST(l.debit - l.credit AS DECIMAL(18,2)) AS value,
        p.asset_method AS method, p.asset_method_number AS number, p.asset_method_period AS period,
        coalesce(p.asset_prorata, false) AS prorata, p.asset_factor AS factor
      FROM cur l JOIN products p ON p.id = l.product_id AND p.asset_method IS NOT NULL
      WHERE l.move_type = 'in_invoice' AND l.state = 'posted' AND l.display_type = 'product' AND l.debit - l.credit > 0),
l AS (SELECT *, CAST((CAST(value * 100 AS BIGINT) * 2 + number) // (2 * number) AS DECIMAL(18,2)) * 0.01 AS inst, last_day(acquired) AS fd, number + CASE WHEN prorata THEN 1 ELSE 0 END AS n
      FROM a WHERE method = 'linear'),
l2 AS (SELECT *, CASE WHEN prorata THEN CAST((CAST(inst * 100 AS BIGINT) * (date_diff('day', acquired, fd) + 1) * 2
          + (date_diff('day', CAST(date_trunc('month', acquired) - INTERVAL (period - 1) MONTH AS DATE), fd) + 1))
          // (2 * (date_diff('day', CAST(date_trunc('month', acquired) - INTERVAL (period - 1) MONTH AS DATE), fd) + 1)) AS DECIMAL(18,2)) * 0.01
          ELSE inst END AS first FROM l),
s AS (SELECT *, unnest(generate_series(1, n)) AS k FROM l2),
s2 AS (SELECT *, CASE WHEN k = 1 THEN 0 ELSE first + (k - 2) * inst END AS before FROM s),
lin AS (SELECT asset_id, CAST(k AS INTEGER) AS seq, CAST(last_day(date_trunc('month', acquired) + INTERVAL ((k - 1) * period) MONTH) AS DATE) AS date,
          CAST(CASE WHEN k = n THEN value - before WHEN k = 1 THEN first ELSE inst END AS DECIMAL(18,2)) AS amount,
          CAST(value - before - CASE WHEN k = n THEN value - before WHEN k = 1 THEN first ELSE inst END AS DECIMAL(18,2)) AS remaining
        FROM s2),
d AS (SELECT * FROM a WHERE method = 'degressive'),
rec AS (
  SELECT asset_id, 1 AS k, CAST(round(value * factor, 2) AS DECIMAL(18,2)) AS amount,
         CAST(value - CAST(round(value * factor, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS rem, number, factor FROM d WHERE number > 1
  UNION ALL
  SELECT asset_id, k + 1, CAST(round(rem * factor, 2) AS DECIMAL(18,2)),
         CAST(rem - CAST(round(rem * factor, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), number, factor FROM rec WHERE k + 1 <= number - 1
),
deg0 AS (
  SELECT asset_id, k, amount, rem AS remaining FROM rec
  UNION ALL SELECT asset_id, k + 1, rem, CAST(0 AS DECIMAL(18,2)) FROM rec WHERE k = number - 1
  UNION ALL SELECT asset_id, 1, value, CAST(0 AS DECIMAL(18,2)) FROM d WHERE number <= 1
),
deg AS (SELECT g.asset_id, CAST(g.k AS INTEGER) AS seq,
          CAST(last_day(date_trunc('month', d.acquired) + INTERVAL ((g.k - 1) * d.period) MONTH) AS DATE) AS date, g.amount, g.remaining
        FROM deg0 g JOIN d ON d.asset_id = g.asset_id),
sch AS (SELECT * FROM lin WHERE amount <> 0 UNION ALL SELECT * FROM deg)
SELECT a.asset_id, a.value AS gross, CAST(coalesce(sum(s.amount) FILTER (WHERE s.date <= $as_of), 0) AS DECIMAL(18,2)) AS posted_amount,
  CAST(coalesce(sum(s.amount) FILTER (WHERE s.date > $as_of), 0) AS DECIMAL(18,2)) AS unposted_amount,
  CAST(count(*) FILTER (WHERE s.date <= $as_of) AS INTEGER) AS posted_count, CAST(count(*) FILTER (WHERE s.date > $as_of) AS INTEGER) AS unposted_count,
  CAST(a.value - coalesce(sum(s.amount) FILTER (WHERE s.date <= $as_of), 0) AS DECIMAL(18,2)) AS residual
FROM a JOIN sch s ON s.asset_id = a.asset_id GROUP BY a.asset_id, a.value
