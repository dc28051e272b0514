-- job line pricing: plain-SQL statement of the report.
WITH r AS (
  SELECT jl.id, sum(t.amount) FILTER (WHERE t.price_include) AS inc,
         sum(t.amount) FILTER (WHERE NOT t.price_include AND t.amount_type = 'percent') AS oth
  FROM (SELECT id, unnest(tax_ids) AS tid FROM job_lines) jl JOIN taxes t ON t.id = jl.tid GROUP BY jl.id
), p0 AS (
  SELECT l.*, CAST(l.quantity * l.price_unit * (1 - l.discount / 100) AS DECIMAL(38,10)) AS net,
         coalesce(r.inc, 0) AS inc, coalesce(r.oth, 0) AS oth
  FROM job_lines l LEFT JOIN r ON r.id = l.id
), p1 AS (SELECT *, CAST(net / (1 + inc / 100) AS DECIMAL(38,10)) AS base FROM p0
), p AS (SELECT *, CAST((net - base) + base * oth / 100 AS DECIMAL(38,10)) AS tax, base + CAST((net - base) + base * oth / 100 AS DECIMAL(38,10)) AS total FROM p1)
SELECT id AS job_line_id, job_id, CAST(net AS DECIMAL(18,2)) AS net, CAST(base AS DECIMAL(18,2)) AS base, CAST(tax AS DECIMAL(18,2)) AS tax, CAST(total AS DECIMAL(18,2)) AS total FROM p
