-- journal ledger: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT * FROM cur WHERE state IN ('draft', 'posted') AND date BETWEEN $date_from AND $date_to AND display_type <> 'line_section'),
mv AS (SELECT journal_id, move_id, max(move_name) AS move_name, min(date) AS date, sum(debit) AS dr, sum(credit) AS cr FROM l GROUP BY 1, 2)
SELECT journal_id, 'move' AS level, move_id, move_name, date, CAST(dr AS DECIMAL(18,2)) AS debit, CAST(cr AS DECIMAL(18,2)) AS credit FROM mv
UNION ALL
SELECT journal_id, 'journal', NULL, NULL, NULL, CAST(sum(dr) AS DECIMAL(18,2)), CAST(sum(cr) AS DECIMAL(18,2)) FROM mv GROUP BY journal_id
