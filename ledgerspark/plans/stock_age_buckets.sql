-- stock age buckets: plain-SQL statement of the report.
WITH sm AS (SELECT DISTINCT ON (id) * FROM stock_moves), done AS (SELECT * FROM sm WHERE state = 'done'),
x AS (SELECT *, date_diff('day', CAST(date AS DATE), $as_of) AS age, coalesce(remaining_value, 0) AS rv FROM done
      WHERE remaining_qty IS NOT NULL AND CAST(date AS DATE) <= $as_of),
y AS (SELECT *, CASE WHEN age <= 0 THEN 0 ELSE least(5, ceil(age / $age_days)) END AS b FROM x)
SELECT company_id, product_id, CAST(sum(remaining_qty) AS DECIMAL(18,4)) AS qty_total, CAST(sum(rv) AS DECIMAL(18,2)) AS value_total,
  CAST(coalesce(sum(remaining_qty) FILTER (WHERE b = 1), 0) AS DECIMAL(18,4)) AS q1, CAST(coalesce(sum(remaining_qty) FILTER (WHERE b = 2), 0) AS DECIMAL(18,4)) AS q2, CAST(coalesce(sum(remaining_qty) FILTER (WHERE b = 3), 0) AS DECIMAL(18,4)) AS q3, CAST(coalesce(sum(remaining_qty) FILTER (WHERE b = 4), 0) AS DECIMAL(18,4)) AS q4, CAST(coalesce(sum(remaining_qty) FILTER (WHERE b = 5), 0) AS DECIMAL(18,4)) AS q5,
  CAST(coalesce(sum(rv) FILTER (WHERE b = 1), 0) AS DECIMAL(18,2)) AS v1, CAST(coalesce(sum(rv) FILTER (WHERE b = 2), 0) AS DECIMAL(18,2)) AS v2, CAST(coalesce(sum(rv) FILTER (WHERE b = 3), 0) AS DECIMAL(18,2)) AS v3, CAST(coalesce(sum(rv) FILTER (WHERE b = 4), 0) AS DECIMAL(18,2)) AS v4, CAST(coalesce(sum(rv) FILTER (WHERE b = 5), 0) AS DECIMAL(18,2)) AS v5
FROM y GROUP BY company_id, product_id
