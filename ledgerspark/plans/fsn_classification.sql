-- fsn classification: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
f0 AS (SELECT company_id, product_id, coalesce(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) FILTER (WHERE date <= $stock_start), 0) AS o, sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS c,
        coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'customer'), 0) AS s
       FROM done WHERE date <= $stock_end GROUP BY 1, 2),
f AS (SELECT *, (o + c) / 2 AS avg, CASE WHEN s = 0 THEN 0 WHEN (o + c) = 0 THEN NULL ELSE round(s / ((o + c) / 2), 2) END AS t FROM f0)
SELECT company_id, product_id, CAST(o AS DECIMAL(18,4)) AS opening, CAST(c AS DECIMAL(18,4)) AS closing, CAST(s AS DECIMAL(18,4)) AS sales, CAST(avg AS DECIMAL(18,4)) AS average, CAST(t AS DECIMAL(18,4)) AS turnover,
  CASE WHEN t > 3 THEN 'Fast' WHEN t BETWEEN 1 AND 3 THEN 'Slow' ELSE 'Non Moving' END AS fsn FROM f
