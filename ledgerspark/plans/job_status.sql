-- job status: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT job_id, count(*) AS n, count(*) FILTER (WHERE line_state = 'complete') AS c, count(*) FILTER (WHERE invoiced) AS i
      FROM job_lines GROUP BY job_id),
v AS (SELECT job_id, count(DISTINCT move_id) AS k FROM cur WHERE move_type = 'out_invoice' AND state <> 'cancel' AND job_id IS NOT NULL GROUP BY job_id)
SELECT j.id AS job_id, coalesce(l.n, 0) AS line_count, coalesce(l.c, 0) AS complete_count, coalesce(l.i, 0) AS invoiced_count,
  coalesce(v.k, 0) AS invoice_count, coalesce(l.n, 0) > 0 AND coalesce(l.i, 0) = coalesce(l.n, 0) AS fully_invoiced
FROM jobs j LEFT JOIN l ON l.job_id = j.id LEFT JOIN v ON v.job_id = j.id
