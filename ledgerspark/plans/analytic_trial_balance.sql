-- analytic trial balance: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL), links AS (
  SELECT id, CAST(part AS BIGINT) AS analytic_account_id, sum(pct) AS pct FROM (
    SELECT id, trim(unnest(string_split(k, ','))) AS part, pct FROM (
      SELECT id, unnest(map_keys(analytic_distribution)) AS k, unnest(map_values(analytic_distribution)) AS pct
      FROM pl WHERE analytic_distribution IS NOT NULL))
  WHERE regexp_full_match(part, '[0-9]+')
  GROUP BY id, CAST(part AS BIGINT)
),
g AS (
  SELECT k.analytic_account_id,
    coalesce(sum(l.debit - l.credit) FILTER (WHERE l.date < $date_from AND (a.include_initial_balance OR l.date >= $fy_start)), 0) AS o,
    coalesce(sum(l.debit) FILTER (WHERE l.date BETWEEN $date_from AND $date_to), 0) AS dr,
    coalesce(sum(l.credit) FILTER (WHERE l.date BETWEEN $date_from AND $date_to), 0) AS cr
  FROM pl l JOIN links k ON k.id = l.id JOIN accounts a ON a.id = l.account_id
  WHERE l.date <= $date_to GROUP BY k.analytic_account_id
), r AS (SELECT analytic_account_id, o, dr, cr, o + dr - cr AS cl FROM g WHERE o <> 0 OR dr <> 0 OR cr <> 0 OR o + dr - cr <> 0)
SELECT analytic_account_id, false AS is_total, CAST(o AS DECIMAL(18,2)) AS opening, CAST(dr AS DECIMAL(18,2)) AS debit, CAST(cr AS DECIMAL(18,2)) AS credit, CAST(cl AS DECIMAL(18,2)) AS closing FROM r
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(o), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(dr), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(cr), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(cl), 0) AS DECIMAL(18,2)) FROM r
