-- fsn xyz report: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
f0 AS (SELECT company_id, product_id, coalesce(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) FILTER (WHERE date <= $stock_start), 0) AS o, sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS c,
        coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'customer'), 0) AS s
       FROM done WHERE date <= $stock_end GROUP BY 1, 2),
f AS (SELECT *, (o + c) / 2 AS avg, CASE WHEN s = 0 THEN 0 WHEN (o + c) = 0 THEN NULL ELSE round(s / ((o + c) / 2), 2) END AS t FROM f0),
v AS (SELECT company_id, product_id, sum(coalesce(remaining_value, 0)) AS value FROM done GROUP BY 1, 2 HAVING sum(coalesce(remaining_value, 0)) > 0),
s AS (SELECT *, 100.0 * CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY company_id) AS DOUBLE) AS share FROM v),
c AS (SELECT *, sum(share) OVER (PARTITION BY company_id ORDER BY value DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM s),
k AS (SELECT c.*, CASE WHEN f.product_id IS NULL THEN 0 ELSE f.t END AS t, CASE WHEN f.t > 3 THEN 'F' WHEN f.t BETWEEN 1 AND 3 THEN 'S' ELSE 'N' END AS fsn,
        CASE WHEN cum < 70 THEN 'X' WHEN cum <= 90 THEN 'Y' ELSE 'Z' END AS xyz
      FROM c LEFT JOIN f ON f.company_id = c.company_id AND f.product_id = c.product_id)
SELECT company_id, product_id, CAST(t AS DECIMAL(18,4)) AS turnover, fsn, CAST(value AS DECIMAL(18,2)) AS value, cum AS cumulative_share, xyz, fsn || xyz AS class FROM k
