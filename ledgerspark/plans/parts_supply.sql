-- parts for open job cards: plain-SQL statement of the report.
WITH oh AS (
  SELECT company_id, product_id, sum(CASE WHEN location_dest_usage = 'internal' THEN quantity ELSE 0 END - CASE WHEN location_usage = 'internal' THEN quantity ELSE 0 END) AS q
  FROM (SELECT DISTINCT ON (id) * FROM stock_moves) WHERE state = 'done' GROUP BY ALL
), need AS (
  SELECT l.id AS job_line_id, l.job_id, j.company_id, l.product_id, l.quantity, p.standard_price, greatest(coalesce(oh.q, 0), 0) AS stock,
         sum(l.quantity) OVER (PARTITION BY j.company_id, l.product_id ORDER BY j.created_at, l.job_id, l.id ROWS UNBOUNDED PRECEDING) - l.quantity AS before
  FROM job_lines l JOIN jobs j ON j.id = l.job_id JOIN products p ON p.id = l.product_id
  LEFT JOIN oh ON oh.company_id = j.company_id AND oh.product_id = l.product_id
  WHERE l.line_state = 'memo' AND NOT l.invoiced AND l.quantity > 0 AND j.state <> 'completed' AND p.is_storable
), served AS (SELECT *, greatest(0, least(quantity, stock - before)) AS from_stock FROM need),
priced AS (
  SELECT s.job_line_id, min({'price': d.price_unit, 'vendor': d.partner_id}) AS best
  FROM served s JOIN desk_lines d ON d.product_id = s.product_id AND d.kind = 'vendor_price' AND d.partner_id IS NOT NULL AND d.price_unit > 0
    AND d.quantity <= s.quantity - s.from_stock AND coalesce(d.valid_from <= $as_of, true) AND coalesce(d.valid_to >= $as_of, true)
  WHERE s.quantity > s.from_stock GROUP BY ALL
)
SELECT s.job_line_id, job_id, company_id, product_id, quantity, CAST(from_stock AS DECIMAL(18,4)) AS from_stock,
       CAST(quantity - from_stock AS DECIMAL(18,4)) AS to_order, best.vendor AS vendor_id,
       CASE WHEN quantity > from_stock THEN coalesce(best.price, standard_price) END AS price_unit
FROM served s LEFT JOIN priced USING (job_line_id)
