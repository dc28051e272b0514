-- product labels: plain-SQL statement of the report.
WITH n AS (SELECT id, default_code, coalesce(name[$lang], name['en_US']) AS nm FROM products)
SELECT id AS product_id, nm AS name_resolved,
  CASE WHEN default_code IS NOT NULL AND default_code <> '' THEN default_code || ' - ' || nm ELSE nm END AS label FROM n
