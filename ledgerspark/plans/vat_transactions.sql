-- vat transactions: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT * FROM cur WHERE state = 'posted' AND tax_exigible AND date BETWEEN $date_from AND $date_to),
x AS (SELECT move_id, tax_id, sum(net) AS net, sum(tax) AS tax FROM (
  SELECT move_id, unnest(list_distinct(tax_ids)) AS tax_id, debit - credit AS net, 0 AS tax FROM l
  UNION ALL SELECT move_id, tax_line_id, 0, debit - credit FROM l WHERE tax_line_id IS NOT NULL) GROUP BY 1, 2),
mv AS (SELECT move_id, max(move_name) AS move_name, max(date) AS date,
        coalesce(min(partner_id) FILTER (WHERE display_type = 'payment_term'), min(partner_id)) AS partner_id
       FROM cur WHERE state = 'posted' GROUP BY move_id)
SELECT x.move_id, x.tax_id, mv.move_name, mv.date, mv.partner_id, p.vat, CAST(x.net AS DECIMAL(18,2)) AS net, CAST(x.tax AS DECIMAL(18,2)) AS tax
FROM x LEFT JOIN mv ON mv.move_id = x.move_id LEFT JOIN partners p ON p.id = mv.partner_id
