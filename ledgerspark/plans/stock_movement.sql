-- stock movement: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done')
SELECT company_id, product_id, CAST(coalesce(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) FILTER (WHERE date < $stock_start), 0) AS DECIMAL(18,4)) AS opening,
  CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'customer'), 0) AS DECIMAL(18,4)) AS sales, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'customer' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS sales_return, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'supplier' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS purchase, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'supplier'), 0) AS DECIMAL(18,4)) AS purchase_return, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS internal_in, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS internal_out, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'inventory' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS adjustment_in, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'inventory'), 0) AS DECIMAL(18,4)) AS adjustment_out, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'production' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS production_in, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'production'), 0) AS DECIMAL(18,4)) AS production_out, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'transit' AND location_dest_usage = 'internal'), 0) AS DECIMAL(18,4)) AS transit_in, CAST(coalesce(sum(quantity) FILTER (WHERE date >= $stock_start AND location_usage = 'internal' AND location_dest_usage = 'transit'), 0) AS DECIMAL(18,4)) AS transit_out,
  CAST(sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS DECIMAL(18,4)) AS closing
FROM done WHERE date <= $stock_end GROUP BY company_id, product_id
