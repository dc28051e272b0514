-- stock aging: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
a AS (SELECT company_id, product_id, sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS qty, min(date) AS first FROM done WHERE date <= $stock_end GROUP BY 1, 2),
b AS (SELECT a.*, round(a.qty * p.standard_price, 2) AS value FROM a LEFT JOIN products p ON p.id = a.product_id)
SELECT company_id, product_id, CAST(qty AS DECIMAL(18,4)) AS qty, CAST(value AS DECIMAL(18,2)) AS value,
  CAST(date_diff('day', CAST(first AS DATE), CAST($stock_end AS DATE)) AS INTEGER) AS age_days,
  CASE WHEN sum(qty) OVER w = 0 THEN NULL ELSE round(100 * qty / sum(qty) OVER w, 2) END AS qty_share,
  CASE WHEN sum(value) OVER w = 0 THEN NULL ELSE round(100 * value / sum(value) OVER w, 2) END AS value_share
FROM b WINDOW w AS (PARTITION BY company_id)
