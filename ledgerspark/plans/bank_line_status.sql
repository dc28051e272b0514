-- bank line status: plain-SQL statement of the report.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM statement_files),
csv0 AS (SELECT file_id, format, unnest(r) AS line, generate_subscripts(r, 1) AS line_no
         FROM (SELECT file_id, format, list_filter(regexp_split_to_array(content, '\r?\n')[2:], lambda x: regexp_replace(x, '\s+', '', 'g') <> '') AS r FROM f WHERE format = 'csv')),
csv AS (SELECT file_id, line_no, format, string_split(line, ',') AS p FROM csv0),
csv_l AS (SELECT file_id, line_no, format, p[1] AS statement_name,
   CASE WHEN p[4] IS NULL OR trim(p[4]) = '' THEN $as_of ELSE CAST(try_strptime(trim(p[4]), '%Y-%m-%d') AS DATE) END AS date,
   CASE WHEN p[2] IS NULL OR trim(p[2]) = '' THEN NULL ELSE TRY_CAST(trim(p[2]) AS DECIMAL(18,2)) END AS amount,
   CASE WHEN p[3] IS NULL OR trim(p[3]) = '' THEN NULL ELSE TRY_CAST(trim(p[3]) AS DECIMAL(18,2)) END AS amount_currency,
   CASE WHEN p[5] IS NULL OR trim(p[5]) = '' THEN NULL ELSE p[5] END AS partner_name,
   len(p) < 5 AS bad, p[2] IS NULL OR trim(p[2]) = '' AS no_amount, false AS exempt FROM csv),
ofx0 AS (SELECT file_id, format, regexp_extract(content, '<BANKID>([^<\r\n]*)', 1) AS statement_name,
   list_filter(regexp_extract_all(content, '(?s)<STMTTRN>(.*?)</STMTTRN>', 1),
     lambda b: trim(regexp_extract(b, '<TRNTYPE>([^<\r\n]*)', 1)) IN ('DEBIT', 'CREDIT')
          AND coalesce(TRY_CAST(trim(regexp_extract(b, '<TRNAMT>([^<\r\n]*)', 1)) AS DECIMAL(18,2)) <> 0, true)) AS bl
   FROM f WHERE format = 'ofx'),
ofx1 AS (SELECT file_id, format, statement_name, unnest(bl) AS b, generate_subscripts(bl, 1) AS line_no FROM ofx0),
ofx_l AS (SELECT file_id, line_no, format, statement_name,
   CASE WHEN trim(regexp_extract(b, '<DTPOSTED>([^<\r\n]*)', 1)) = '' THEN $as_of
        ELSE CAST(try_strptime(left(trim(regexp_extract(b, '<DTPOSTED>([^<\r\n]*)', 1)), 8), '%Y%m%d') AS DATE) END AS date,
   CASE WHEN trim(regexp_extract(b, '<TRNAMT>([^<\r\n]*)', 1)) = '' THEN NULL
        ELSE TRY_CAST(trim(regexp_extract(b, '<TRNAMT>([^<\r\n]*)', 1)) AS DECIMAL(18,2)) END AS amount,
   CAST(NULL AS DECIMAL(18,2)) AS amount_currency, regexp_extract(b, '<NAME>([^<\r\n]*)', 1) AS partner_name,
   false AS bad, trim(regexp_extract(b, '<TRNAMT>([^<\r\n]*)', 1)) = '' AS no_amount, false AS exempt FROM ofx1),
qif0 AS (SELECT file_id, format, list_filter(string_split(content, '^'), lambda r: regexp_replace(regexp_replace(r, '(?m)^!.*$$', '', 'g'), '\s+', '', 'g') <> '') AS rs
   FROM f WHERE format = 'qif'),
qif1 AS (SELECT file_id, format, unnest(rs) AS rec, generate_subscripts(rs, 1) AS line_no FROM qif0),
qif2 AS (SELECT *, trim(regexp_extract(rec, '(?m)^D(.*)$$', 1)) AS d, trim(regexp_extract(rec, '(?m)^T(.*)$$', 1)) AS t,
   regexp_extract(rec, '(?m)^P(.*)$$', 1) AS pp FROM qif1),
qif_l AS (SELECT file_id, line_no, format, CASE WHEN trim(pp) = '' THEN NULL ELSE pp END AS statement_name,
   CASE WHEN d = '' THEN $as_of ELSE CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS date,
   CASE WHEN t = '' THEN NULL ELSE TRY_CAST(t AS DECIMAL(18,2)) END AS amount, CAST(NULL AS DECIMAL(18,2)) AS amount_currency,
   CAST(NULL AS VARCHAR) AS partner_name, false AS bad, t = '' OR TRY_CAST(t AS DECIMAL(18,2)) = 0 AS no_amount, true AS exempt FROM qif2),
l AS (SELECT * FROM csv_l UNION ALL SELECT * FROM ofx_l UNION ALL SELECT * FROM qif_l),
names AS (SELECT name, count(*) AS n, min(id) AS pid FROM partners WHERE name IS NOT NULL GROUP BY name),
j AS (SELECT l.*, names.n, names.pid, l.partner_name IS NOT NULL AND NOT l.exempt AS matched FROM l LEFT JOIN names ON names.name = l.partner_name),
imported AS (SELECT file_id, CAST(line_no AS INTEGER) AS line_no, format, statement_name, date, amount, amount_currency, partner_name,
  CASE WHEN matched AND n = 1 THEN pid END AS partner_id,
  CASE WHEN bad THEN 'bad_format'
       WHEN statement_name IS NULL OR trim(statement_name) = '' THEN 'missing_name'
       WHEN no_amount OR amount IS NULL THEN 'missing_amount'
       WHEN format = 'qif' AND (statement_name IS NULL OR trim(statement_name) = '') THEN 'missing_payee'
       WHEN matched AND n IS NULL THEN 'unknown_partner'
       WHEN matched AND n > 1 THEN 'ambiguous_partner' END AS reject_reason
FROM j),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines) WHERE rn = 1
),
booked AS (SELECT journal_id, date, CAST(debit - credit AS DECIMAL(18,2)) AS amount, count(*) AS n FROM cur
           WHERE state = 'posted' AND account_id IN (SELECT id FROM accounts WHERE account_type = 'asset_cash') GROUP BY ALL),
withj AS (SELECT i.*, f.journal_id, row_number() OVER (PARTITION BY f.journal_id, i.date, i.amount ORDER BY i.file_id, i.line_no) AS turn
          FROM imported i LEFT JOIN f ON f.file_id = i.file_id)
SELECT w.file_id, w.line_no, w.journal_id, w.date, w.amount, w.partner_id, w.reject_reason,
  CASE WHEN w.turn <= b.n THEN 'reconciled' WHEN w.reject_reason IS NOT NULL THEN 'invalid' ELSE 'valid' END AS status
FROM withj w LEFT JOIN booked b ON b.journal_id = w.journal_id AND b.date = w.date AND b.amount = w.amount
