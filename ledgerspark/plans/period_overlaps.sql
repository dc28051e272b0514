-- period overlaps: plain-SQL statement of the report.
WITH r AS (SELECT id, employee_id, CAST(date_from AS DATE) AS date_start, CAST(date_to AS DATE) AS date_end FROM leaves WHERE state <> 'refuse'),
earlier AS (
  SELECT a.id, arg_max(b.id, date_diff('day', DATE '1900-01-01', b.date_end) * 100000000 + b.id) AS prev_id, max(b.date_end) AS prev_end
  FROM r a JOIN r b ON b.employee_id = a.employee_id AND (b.date_start < a.date_start OR (b.date_start = a.date_start AND b.id < a.id))
  GROUP BY a.id)
SELECT r.id, r.employee_id, r.date_start, r.date_end,
  CASE WHEN r.date_start > r.date_end THEN 'inverted' ELSE 'overlap' END AS issue,
  CASE WHEN r.date_start > r.date_end THEN NULL ELSE e.prev_id END AS overlaps_with
FROM r LEFT JOIN earlier e ON e.id = r.id
WHERE r.date_start > r.date_end OR (e.prev_end IS NOT NULL AND r.date_start <= e.prev_end)
