-- chart series: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
)
SELECT l.company_id, p.category_name, CAST(sum(l.credit - l.debit) AS DECIMAL(18,2)) AS revenue, count(*) AS line_count
FROM cur l JOIN products p ON p.id = l.product_id
WHERE l.state = 'posted' AND l.move_type = 'out_invoice' AND l.display_type = 'product'
  AND CAST(l.create_date AS DATE) BETWEEN $date_from AND $date_to
GROUP BY l.company_id, p.category_name
