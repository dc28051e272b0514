-- job billing: plain-SQL statement of the report.
WITH x AS (SELECT l.*, CASE WHEN l.department IS NULL THEN 'none' WHEN l.department = 'paint_material' THEN 'paint_materials' ELSE l.department END AS dept, j.company_id, CASE WHEN j.is_claim AND j.insurer_id IS NOT NULL THEN j.insurer_id ELSE j.partner_id END AS bill_to,
             p.is_vehicle, CAST(round(l.quantity * l.price_unit * (1 - l.discount * 0.01), 2) AS DECIMAL(18,2)) AS sub
           FROM job_lines l JOIN jobs j ON j.id = l.job_id LEFT JOIN products p ON p.id = l.product_id
           WHERE l.line_state = 'complete' AND NOT l.invoiced)
SELECT 'customer_invoice' AS document_type, 'INV-JOB-' || CAST(job_id AS VARCHAR) AS document_key, job_id, id AS job_line_id, company_id,
  bill_to AS partner_id, product_id, dept AS department, quantity, price_unit, discount, sub AS amount FROM x
UNION ALL
SELECT 'stock_move', 'SM-JL-' || CAST(id AS VARCHAR), job_id, id, company_id, NULL, product_id, dept, quantity, price_unit, discount, NULL FROM x
WHERE dept IN ('parts', 'bodyshop_parts', 'tyre', 'lubricant', 'material', 'consumable', 'paint_materials', 'car_care') OR coalesce(is_vehicle, false)
UNION ALL
SELECT 'vendor_bill', 'BILL-JOB-' || CAST(job_id AS VARCHAR), job_id, id, company_id, NULL, product_id, dept, quantity, price_unit, discount, sub FROM x
WHERE dept = 'sublets'
