-- account group tree: plain-SQL statement of the report.
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
), pl AS (SELECT * FROM cur WHERE state = 'posted' AND account_id IS NOT NULL),
lines AS (SELECT l.*, a.include_initial_balance AS iib FROM pl l JOIN accounts a ON a.id = l.account_id WHERE l.date <= $date_to),
per_acc AS (
  SELECT account_id,
    coalesce(sum(debit - credit) FILTER (WHERE date < $date_from AND (iib OR date >= $fy_start)), 0) AS opening,
    coalesce(sum(debit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS debit,
    coalesce(sum(credit) FILTER (WHERE date BETWEEN $date_from AND $date_to), 0) AS credit
  FROM lines GROUP BY account_id
),
ue AS (
  SELECT a.id AS account_id, coalesce((SELECT sum(l.debit - l.credit) FROM lines l JOIN accounts x ON x.id = l.account_id
      WHERE x.company_id = a.company_id AND NOT l.iib AND l.date < $fy_start), 0) AS opening, 0 AS debit, 0 AS credit
  FROM accounts a WHERE a.account_type = 'equity_unaffected'
),
tb AS (SELECT account_id, sum(opening) AS opening, sum(debit) AS debit, sum(credit) AS credit
       FROM (SELECT * FROM per_acc UNION ALL SELECT * FROM ue) GROUP BY account_id),
g(group_id, parent_id, name, prefix) AS (VALUES $account_groups),
tree AS (
  SELECT group_id, 0 AS level, name AS name_path, prefix AS code_path, [group_id] AS above FROM g WHERE parent_id IS NULL
  UNION ALL
  SELECT g.group_id, level + 1, name_path || '/' || g.name, code_path || '/' || g.prefix, list_append(above, g.group_id)
  FROM g JOIN tree t ON g.parent_id = t.group_id
),
own AS (
  SELECT a.company_id, tb.*, (SELECT g.group_id FROM g WHERE starts_with(a.code, g.prefix) ORDER BY length(g.prefix) DESC, g.group_id LIMIT 1) AS group_id
  FROM tb JOIN accounts a ON a.id = tb.account_id
),
up AS (SELECT own.*, unnest(t.above) AS top FROM own JOIN tree t USING (group_id)),
all_rows AS (
  SELECT company_id, up.top AS group_id, CAST(NULL AS BIGINT) AS account_id, t.level, t.name_path, t.code_path, sum(opening) AS opening, sum(debit) AS debit, sum(credit) AS credit
  FROM up JOIN tree t ON t.group_id = up.top GROUP BY ALL
  UNION ALL
  SELECT company_id, own.group_id, account_id, coalesce(t.level + 1, 0), t.name_path, t.code_path, opening, debit, credit FROM own LEFT JOIN tree t USING (group_id)
)
SELECT company_id, CAST(group_id AS BIGINT) AS group_id, CAST(account_id AS BIGINT) AS account_id, CAST(level AS INTEGER) AS level, name_path, code_path,
       CAST(opening AS DECIMAL(18,2)) AS opening, CAST(debit AS DECIMAL(18,2)) AS debit, CAST(credit AS DECIMAL(18,2)) AS credit,
       CAST(opening + debit - credit AS DECIMAL(18,2)) AS closing
FROM all_rows WHERE opening <> 0 OR debit <> 0 OR credit <> 0 OR opening + debit - credit <> 0
