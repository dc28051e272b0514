-- xyz classification: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
v AS (SELECT company_id, product_id, sum(coalesce(remaining_value, 0)) AS value FROM done GROUP BY 1, 2 HAVING sum(coalesce(remaining_value, 0)) > 0),
s AS (SELECT *, round(100 * value / sum(value) OVER (PARTITION BY company_id), 2) AS share FROM v),
c AS (SELECT *, sum(share) OVER (PARTITION BY company_id ORDER BY value DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM s)
SELECT company_id, product_id, CAST(value AS DECIMAL(18,2)) AS value, CAST(share AS DECIMAL(18,2)) AS share, CAST(cum AS DECIMAL(18,2)) AS cumulative_share,
  CASE WHEN cum < 70 THEN 'X' WHEN cum <= 90 THEN 'Y' ELSE 'Z' END AS xyz FROM c
