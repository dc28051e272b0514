-- invoice discount check: plain-SQL statement of the report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
l AS (SELECT *, coalesce(discount, 0) AS pct, coalesce(discount_fixed, 0) AS fx FROM cur
      WHERE display_type = 'product' AND quantity IS NOT NULL AND price_unit IS NOT NULL),
s AS (SELECT id, move_id, CASE WHEN pct <> 0 AND fx <> 0 THEN NULL
        WHEN fx <> 0 THEN round(quantity * (price_unit - fx), 2)
        ELSE round(quantity * price_unit * (1 - pct * 0.01), 2) END AS sub, abs(debit - credit) AS stored FROM l)
SELECT id, move_id, CAST(sub AS DECIMAL(18,2)) AS subtotal, CAST(stored AS DECIMAL(18,2)) AS stored, coalesce(sub <> stored, false) AS mismatch,
  CASE WHEN sub IS NULL THEN 'both_discounts' END AS error FROM s
