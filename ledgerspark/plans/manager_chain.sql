-- manager chain: plain-SQL statement of the report.
WITH RECURSIVE e AS (SELECT c.id AS employee_id, c.parent_id AS manager_id FROM employees c JOIN employees p ON p.id = c.parent_id),
walk(employee_id, manager_id, depth, seen) AS (
  SELECT employee_id, manager_id, 1, [manager_id] FROM e
  UNION ALL
  SELECT w.employee_id, e.manager_id, w.depth + 1, list_append(w.seen, e.manager_id) FROM walk w JOIN e ON e.employee_id = w.manager_id
  WHERE NOT list_contains(w.seen, e.manager_id) AND w.depth < 1000
)
SELECT employee_id, manager_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY employee_id, manager_id
