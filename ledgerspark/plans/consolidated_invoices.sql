-- consolidated invoices: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), m AS (
  SELECT id, sum(a) AS a FROM (
    SELECT debit_move_id AS id, -amount AS a FROM matches UNION ALL SELECT credit_move_id, amount FROM matches) GROUP BY id
),
inv AS (SELECT * FROM cur WHERE move_type = 'out_invoice' AND state = 'posted' AND date BETWEEN $date_from AND $date_to),
pt AS (SELECT i.move_id, i.partner_id, i.company_id, i.debit - i.credit + coalesce(m.a, 0) AS residual
       FROM inv i LEFT JOIN m ON m.id = i.id WHERE i.display_type = 'payment_term'),
amt AS (SELECT move_id, sum(credit - debit) FILTER (WHERE display_type = 'product') AS untaxed,
        sum(credit - debit) FILTER (WHERE display_type = 'tax') AS tax FROM inv GROUP BY move_id)
SELECT pt.partner_id, count(DISTINCT pt.move_id) AS invoice_count, CAST(sum(coalesce(amt.untaxed, 0)) AS DECIMAL(18,2)) AS untaxed,
  CAST(sum(coalesce(amt.tax, 0)) AS DECIMAL(18,2)) AS tax, CAST(sum(pt.residual) AS DECIMAL(18,2)) AS residual, list_sort(list(DISTINCT pt.company_id)) AS companies
FROM pt LEFT JOIN amt ON amt.move_id = pt.move_id WHERE pt.residual <> 0 GROUP BY pt.partner_id
