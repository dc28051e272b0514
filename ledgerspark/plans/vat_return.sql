-- vat return: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT c.*, coalesce(g.type_tax_use, t.type_tax_use) AS use, a.is_vat FROM cur c LEFT JOIN taxes t ON t.id = c.tax_line_id LEFT JOIN taxes g ON g.id = t.parent_id LEFT JOIN accounts a ON a.id = c.account_id AND a.is_vat
      WHERE c.state = 'posted' AND c.date <= $date_to),
g AS (SELECT company_id,
  coalesce(sum(credit - debit) FILTER (WHERE date >= $date_from AND use = 'sale'), 0) AS s,
  coalesce(sum(debit - credit) FILTER (WHERE date >= $date_from AND use = 'purchase'), 0) AS p,
  coalesce(sum(debit - credit) FILTER (WHERE date >= $date_from AND is_vat AND tax_line_id IS NULL AND move_type = 'entry'), 0) AS st,
  coalesce(sum(debit - credit) FILTER (WHERE date < $date_from AND is_vat), 0) AS op
  FROM l GROUP BY company_id)
SELECT company_id, CAST(s AS DECIMAL(18,2)) AS sales_tax, CAST(p AS DECIMAL(18,2)) AS purchase_tax, CAST(s - p AS DECIMAL(18,2)) AS payable, CAST(st AS DECIMAL(18,2)) AS settlements,
  CAST(st - (s - p) AS DECIMAL(18,2)) AS balance, CAST(op AS DECIMAL(18,2)) AS vat_opening FROM g
