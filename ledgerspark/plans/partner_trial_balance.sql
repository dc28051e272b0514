-- partner trial balance: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
g AS (
  SELECT l.company_id, l.account_id, l.partner_id,
    coalesce(sum(debit - credit) FILTER (WHERE date < $date_from), 0) AS o,
    coalesce(sum(debit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS dr,
    coalesce(sum(credit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS cr
  FROM pl l JOIN accounts a ON a.id = l.account_id AND a.account_type IN ('asset_receivable', 'liability_payable')
  WHERE l.date <= $date_to
  GROUP BY l.company_id, l.account_id, l.partner_id
)
SELECT company_id, account_id, partner_id, CAST(o AS DECIMAL(18,2)) AS opening, CAST(dr AS DECIMAL(18,2)) AS debit, CAST(cr AS DECIMAL(18,2)) AS credit,
  CAST(dr - cr AS DECIMAL(18,2)) AS period_balance, CAST(o + dr - cr AS DECIMAL(18,2)) AS closing
FROM g WHERE o <> 0 OR dr <> 0 OR cr <> 0 OR o + dr - cr <> 0
