-- last purchase: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, product_id ORDER BY date DESC, id DESC) AS rn FROM done
      WHERE location_usage = 'supplier' AND location_dest_usage = 'internal')
SELECT company_id, product_id, id AS move_id, date, partner_id, quantity, price_unit FROM r
WHERE rn = 1 AND date BETWEEN $stock_start AND $stock_end
