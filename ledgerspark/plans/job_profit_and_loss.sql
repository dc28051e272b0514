-- job profit and loss: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
jm AS (SELECT job_id,
   coalesce(sum(credit - debit) FILTER (WHERE move_type IN ('out_invoice', 'out_refund')), 0) AS revenue,
   coalesce(sum(debit - credit) FILTER (WHERE move_type IN ('in_invoice', 'in_refund')), 0) AS cost
 FROM cur WHERE display_type = 'product' AND state IN ('draft', 'posted') AND job_id IS NOT NULL GROUP BY job_id),
l AS (SELECT job_id, quantity * price_unit * (1 - discount * 0.01) AS net,
        CASE WHEN department IS NULL THEN 'none' WHEN department = 'paint_material' THEN 'paint_materials' ELSE department END AS dept
      FROM job_lines WHERE line_state <> 'x_state'),
s AS (SELECT job_id, coalesce(sum(net) FILTER (WHERE dept IN ('labour', 'bodyshop_labour')), 0) AS labour, coalesce(sum(net) FILTER (WHERE dept IN ('parts', 'bodyshop_parts', 'tyre')), 0) AS parts, coalesce(sum(net) FILTER (WHERE dept IN ('material', 'lubricant', 'consumable', 'paint_materials', 'car_care')), 0) AS material, coalesce(sum(net) FILTER (WHERE dept IN ('sublets')), 0) AS sublet,
        sum(net) AS revenue FROM l GROUP BY job_id)
SELECT j.id AS job_id, CAST(coalesce(s.labour, 0) AS DECIMAL(18,2)) AS labour, CAST(coalesce(s.parts, 0) AS DECIMAL(18,2)) AS parts, CAST(coalesce(s.material, 0) AS DECIMAL(18,2)) AS material, CAST(coalesce(s.sublet, 0) AS DECIMAL(18,2)) AS sublet, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(jm.cost, 0) AS DECIMAL(18,2)) AS cost, CAST(coalesce(s.revenue, 0) - coalesce(jm.cost, 0) AS DECIMAL(18,2)) AS profit
FROM jobs j LEFT JOIN s ON s.job_id = j.id LEFT JOIN jm ON jm.job_id = j.id
WHERE CAST(j.created_at AS DATE) BETWEEN $date_from AND $date_to
