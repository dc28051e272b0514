-- job department totals: plain-SQL statement of the report.
WITH r AS (
  SELECT jl.id, sum(t.amount) FILTER (WHERE t.price_include) AS inc,
         sum(t.amount) FILTER (WHERE NOT t.price_include AND t.amount_type = 'percent') AS oth
  FROM (SELECT id, unnest(tax_ids) AS tid FROM job_lines) jl JOIN taxes t ON t.id = jl.tid GROUP BY jl.id
), p0 AS (
  SELECT l.*, CAST(l.quantity * l.price_unit * (1 - l.discount / 100) AS DECIMAL(38,10)) AS net,
         coalesce(r.inc, 0) AS inc, coalesce(r.oth, 0) AS oth
  FROM job_lines l LEFT JOIN r ON r.id = l.id
), p1 AS (SELECT *, CAST(net / (1 + inc / 100) AS DECIMAL(38,10)) AS base FROM p0
), p AS (SELECT *, CAST((net - base) + base * oth / 100 AS DECIMAL(38,10)) AS tax, base + CAST((net - base) + base * oth / 100 AS DECIMAL(38,10)) AS total FROM p1),
d AS (SELECT *, CASE WHEN department IS NULL THEN 'none' WHEN department = 'paint_material' THEN 'paint_materials' ELSE department END AS dept FROM p)
SELECT job_id, CAST(sum(quantity * price_unit) AS DECIMAL(18,2)) AS gross, CAST(sum(quantity * price_unit) - sum(net) AS DECIMAL(18,2)) AS discount,
  CAST(sum(base) AS DECIMAL(18,2)) AS subtotal, CAST(sum(tax) AS DECIMAL(18,2)) AS vat, CAST(sum(total) AS DECIMAL(18,2)) AS total,
  CAST(coalesce(sum(net) FILTER (WHERE dept = 'labour'), 0) AS DECIMAL(18,2)) AS labour, CAST(coalesce(sum(net) FILTER (WHERE dept = 'parts'), 0) AS DECIMAL(18,2)) AS parts, CAST(coalesce(sum(net) FILTER (WHERE dept = 'material'), 0) AS DECIMAL(18,2)) AS material, CAST(coalesce(sum(net) FILTER (WHERE dept = 'lubricant'), 0) AS DECIMAL(18,2)) AS lubricant, CAST(coalesce(sum(net) FILTER (WHERE dept = 'sublets'), 0) AS DECIMAL(18,2)) AS sublets, CAST(coalesce(sum(net) FILTER (WHERE dept = 'tyre'), 0) AS DECIMAL(18,2)) AS tyre, CAST(coalesce(sum(net) FILTER (WHERE dept = 'consumable'), 0) AS DECIMAL(18,2)) AS consumable, CAST(coalesce(sum(net) FILTER (WHERE dept = 'bodyshop_labour'), 0) AS DECIMAL(18,2)) AS bodyshop_labour, CAST(coalesce(sum(net) FILTER (WHERE dept = 'bodyshop_parts'), 0) AS DECIMAL(18,2)) AS bodyshop_parts, CAST(coalesce(sum(net) FILTER (WHERE dept = 'paint_materials'), 0) AS DECIMAL(18,2)) AS paint_materials, CAST(coalesce(sum(net) FILTER (WHERE dept = 'car_care'), 0) AS DECIMAL(18,2)) AS car_care
FROM d GROUP BY job_id
