-- journal lines snapshot: plain-SQL statement of the report (the analytic map is given as its entries,
-- since a stored map may repeat a key).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
mv AS (SELECT move_id, sum(debit) <> sum(credit) AS unbal FROM cur WHERE state <> 'cancel' GROUP BY move_id),
r AS (SELECT c.*, CASE
    WHEN c.debit < 0 OR c.credit < 0 THEN 'negative_amount'
    WHEN c.debit <> 0 AND c.credit <> 0 THEN 'both_sides'
    WHEN c.account_id IS NULL AND c.display_type <> 'line_section' THEN 'missing_account'
    WHEN c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id AND a.company_id = c.company_id)
      THEN 'unknown_account'
    WHEN coalesce(mv.unbal, false) THEN 'unbalanced_move' END AS reject_reason
  FROM cur c LEFT JOIN mv ON mv.move_id = c.move_id)
SELECT id, move_id, move_name, move_type, state, company_id, journal_id, journal_type, account_id, partner_id, product_id, job_id, date, invoice_date, due_date, display_type, name, ref, debit, credit, currency, amount_currency, quantity, price_unit, discount, discount_fixed, tax_line_id, tax_ids, tax_exigible, map_entries(analytic_distribution) AS analytic_distribution, create_date, write_date, reject_reason IS NULL AS valid, reject_reason FROM r
