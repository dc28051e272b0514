-- monthly balances per account and partner: plain-SQL statement of the final result.
SELECT company_id, account_id, partner_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(debit) AS DECIMAL(18,2)) AS debit, CAST(sum(credit) AS DECIMAL(18,2)) AS credit
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM journal_lines)
WHERE rn = 1 AND state = 'posted' AND account_id IS NOT NULL GROUP BY ALL
