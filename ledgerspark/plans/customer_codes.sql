-- customer codes: plain-SQL statement of the report.
WITH ex AS (SELECT regexp_extract(customer_code, '^(RT|FL)([0-9]+)$$', 1) AS prefix,
                   CAST(regexp_extract(customer_code, '^(RT|FL)([0-9]+)$$', 2) AS DECIMAL(38,0)) AS num
            FROM partners WHERE regexp_full_match(customer_code, '(RT|FL)[0-9]+')),
st AS (SELECT prefix, max(num) AS start FROM ex GROUP BY prefix),
todo AS (SELECT id, customer_type, CASE customer_type WHEN 'retail' THEN 'RT' ELSE 'FL' END AS prefix FROM partners
         WHERE customer_type IN ('retail', 'fleet') AND (customer_code IS NULL OR customer_code = '')),
n AS (SELECT t.*, coalesce(st.start, 0) + row_number() OVER (PARTITION BY t.prefix ORDER BY t.id) AS n
      FROM todo t LEFT JOIN st ON st.prefix = t.prefix)
SELECT id AS partner_id, customer_type, prefix || CASE WHEN length(CAST(CAST(n AS BIGINT) AS VARCHAR)) < 3
  THEN lpad(CAST(CAST(n AS BIGINT) AS VARCHAR), 3, '0') ELSE CAST(CAST(n AS BIGINT) AS VARCHAR) END AS customer_code FROM n
