-- overstock: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
f0 AS (SELECT company_id, product_id, coalesce(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) FILTER (WHERE CAST(date AS DATE) <= $date_from), 0) AS o, sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS c,
        coalesce(sum(quantity) FILTER (WHERE CAST(date AS DATE) >= $date_from AND location_usage = 'internal' AND location_dest_usage = 'customer'), 0) AS s
       FROM done WHERE CAST(date AS DATE) <= $date_to GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN s = 0 THEN 0 WHEN (o + c) = 0 THEN NULL ELSE round(s / ((o + c) / 2), 2) END AS t FROM f0),
d0 AS (SELECT company_id, product_id,
   coalesce(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) FILTER (WHERE state = 'done' AND CAST(date AS DATE) <= $date_to), 0) AS on_hand,
   coalesce(sum(quantity) FILTER (WHERE state IN ('waiting', 'confirmed', 'assigned') AND location_dest_usage = 'internal'), 0) AS pin,
   coalesce(sum(quantity) FILTER (WHERE state IN ('waiting', 'confirmed', 'assigned') AND location_usage = 'internal'), 0) AS pout,
   coalesce(sum(quantity) FILTER (WHERE state NOT IN ('cancel', 'draft') AND CAST(date AS DATE) BETWEEN $date_from AND $date_to
       AND location_usage = 'internal' AND location_dest_usage = 'customer'), 0) AS sales
 FROM sm GROUP BY 1, 2),
d AS (SELECT d0.*, on_hand + pin - pout AS virtual,
        CASE WHEN round(sales / (date_diff('day', $date_from, $date_to) + 1), 2) = 0 THEN 0.001
             ELSE round(sales / (date_diff('day', $date_from, $date_to) + 1), 2) END AS ads,
        p.standard_price, f.t, CASE WHEN f.t > 3 THEN 'Fast' WHEN f.t BETWEEN 1 AND 3 THEN 'Slow' ELSE 'Non Moving' END AS fsn
      FROM d0 LEFT JOIN f ON f.company_id = d0.company_id AND f.product_id = d0.product_id LEFT JOIN products p ON p.id = d0.product_id)
SELECT company_id, product_id, CAST(virtual AS DECIMAL(18,4)) AS virtual, CAST(ads AS DECIMAL(18,4)) AS ads, CAST(round(virtual - ads * $horizon, 0) AS DECIMAL(18,4)) AS excess,
  CAST(round(CAST(round(virtual - ads * $horizon, 0) AS DECIMAL(18,4)) * standard_price, 2) AS DECIMAL(18,2)) AS excess_value,
  CAST(virtual AS DOUBLE) / CAST(ads AS DOUBLE) AS cover_days, fsn FROM d
