-- close blockers: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
lk AS (SELECT * FROM (VALUES $lock_dates) v(company_id, lock_date)),
mv AS (SELECT move_id, max(company_id) AS company_id, max(move_name) AS move_name, max(date) AS date, count(*) AS line_count,
       bool_and(state = 'draft') AS draft FROM cur GROUP BY move_id)
SELECT mv.company_id, mv.move_id, mv.move_name, mv.date, mv.line_count FROM mv JOIN lk ON lk.company_id = mv.company_id
WHERE mv.draft AND mv.date <= lk.lock_date
