-- lines of ledger requests: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), r(request_id, company_id, date_from, date_to, with_drafts, journals, accts, partner_list, categories, analytics) AS (VALUES $ledger_requests),
links AS (
  SELECT id, list(CAST(trim(part) AS BIGINT)) AS ids
  FROM (SELECT id, unnest(string_split(k, ',')) AS part FROM (SELECT id, unnest(map_keys(analytic_distribution)) AS k FROM cur))
  WHERE regexp_full_match(trim(part), '[0-9]+') GROUP BY id
),
hit AS (
  SELECT r.request_id, r.date_from, l.*
  FROM cur l JOIN accounts a ON a.id = l.account_id JOIN r ON r.company_id = l.company_id
  LEFT JOIN partners p ON p.id = l.partner_id LEFT JOIN links k ON k.id = l.id
  WHERE l.display_type <> 'line_section' AND (l.state = 'posted' OR (r.with_drafts AND l.state = 'draft')) AND l.date <= r.date_to
    AND (a.include_initial_balance OR l.date >= date_trunc('year', r.date_from))
    AND (len(r.journals) = 0 OR list_contains(r.journals, l.journal_id)) AND (len(r.accts) = 0 OR list_contains(r.accts, l.account_id))
    AND (len(r.partner_list) = 0 OR list_contains(r.partner_list, l.partner_id))
    AND (len(r.categories) = 0 OR list_has_any(r.categories, p.category_ids)) AND (len(r.analytics) = 0 OR list_has_any(r.analytics, k.ids))
),
o AS (SELECT request_id, account_id, sum(debit - credit) AS opening FROM hit WHERE date < date_from GROUP BY ALL)
SELECT CAST(request_id AS BIGINT) AS request_id, id AS line_id, account_id, date, move_id, move_name, partner_id, name, debit, credit,
       CAST(coalesce(opening, 0) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(opening, 0) + sum(debit - credit) OVER (PARTITION BY request_id, account_id ORDER BY date, move_id, id
                                                             ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS cumul_balance
FROM hit LEFT JOIN o USING (request_id, account_id) WHERE date >= date_from
