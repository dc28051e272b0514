-- job margin: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
jm AS (SELECT job_id,
   coalesce(sum(credit - debit) FILTER (WHERE move_type IN ('out_invoice', 'out_refund')), 0) AS revenue,
   coalesce(sum(debit - credit) FILTER (WHERE move_type IN ('in_invoice', 'in_refund')), 0) AS cost
 FROM cur WHERE display_type = 'product' AND state IN ('draft', 'posted') AND job_id IS NOT NULL GROUP BY job_id)
SELECT jm.job_id, j.partner_id, j.company_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(cost AS DECIMAL(18,2)) AS cost, CAST(revenue - cost AS DECIMAL(18,2)) AS margin
FROM jm LEFT JOIN jobs j ON j.id = jm.job_id
