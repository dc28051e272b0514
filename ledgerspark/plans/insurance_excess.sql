-- insurance excess: plain-SQL statement of the report.
WITH s AS (SELECT job_id, sum(round(quantity * price_unit * (1 - discount * 0.01), 2)) AS sub FROM job_lines
           WHERE line_state <> 'x_state' GROUP BY job_id)
SELECT j.id AS job_id, j.insurer_id, CAST(coalesce(s.sub, 0) AS DECIMAL(18,2)) AS subtotal, CAST(coalesce(j.excess_amount, 0) AS DECIMAL(18,2)) AS excess,
  CAST(coalesce(s.sub, 0) - coalesce(j.excess_amount, 0) AS DECIMAL(18,2)) AS insurer_due
FROM jobs j LEFT JOIN s ON s.job_id = j.id WHERE j.is_claim
