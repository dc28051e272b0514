-- jobs from estimates: plain-SQL statement of the report.
WITH e AS (SELECT l.*, CASE WHEN department IS NULL THEN 'none' WHEN department = 'paint_material' THEN 'paint_materials' ELSE department END AS dept FROM job_lines l JOIN jobs j ON j.id = l.job_id WHERE l.line_state = 'memo' AND j.state <> 'completed')
SELECT 'job_line' AS document_type, 'JL-EST-' || CAST(id AS VARCHAR) AS document_key, job_id, id AS estimate_line_id, dept AS department,
  product_id, quantity, price_unit, discount, CAST(NULL AS DECIMAL(18,4)) AS assigned_hours FROM e
UNION ALL
SELECT 'timesheet', 'TS-EST-' || CAST(id AS VARCHAR), job_id, id, dept, product_id, quantity, price_unit, discount, quantity
FROM e WHERE dept IN ('labour', 'bodyshop_labour')
