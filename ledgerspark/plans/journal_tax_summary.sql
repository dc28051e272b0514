-- journal tax summary: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT * FROM cur WHERE state = 'posted' AND date BETWEEN $date_from AND $date_to AND tax_exigible),
x AS (
  SELECT journal_id, t AS tax_id, debit AS bd, credit AS bc, 0 AS td, 0 AS tc FROM (SELECT *, unnest(list_distinct(tax_ids)) AS t FROM l)
  UNION ALL
  SELECT journal_id, tax_line_id, 0, 0, debit, credit FROM l WHERE tax_line_id IS NOT NULL
)
SELECT journal_id, tax_id, CAST(sum(bd) AS DECIMAL(18,2)) AS base_debit, CAST(sum(bc) AS DECIMAL(18,2)) AS base_credit, CAST(sum(bd) - sum(bc) AS DECIMAL(18,2)) AS base_balance,
  CAST(sum(td) AS DECIMAL(18,2)) AS tax_debit, CAST(sum(tc) AS DECIMAL(18,2)) AS tax_credit, CAST(sum(td) - sum(tc) AS DECIMAL(18,2)) AS tax_balance
FROM x GROUP BY journal_id, tax_id
