-- stock availability: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
oh AS (SELECT company_id, product_id, sum((CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END)) AS q FROM done GROUP BY 1, 2)
SELECT l.id AS job_line_id, l.job_id, l.product_id, CAST(coalesce(oh.q, 0) AS DECIMAL(18,4)) AS on_hand,
  coalesce(oh.q, 0) <= 0 AND coalesce(p.is_storable, false) AND NOT coalesce(p.is_vehicle, false) AS blocked
FROM job_lines l LEFT JOIN jobs j ON j.id = l.job_id LEFT JOIN oh ON oh.company_id = j.company_id AND oh.product_id = l.product_id
LEFT JOIN products p ON p.id = l.product_id WHERE l.product_id IS NOT NULL
