-- active contracts: plain-SQL statement of the report.
WITH ac AS (SELECT id AS employee_id, contract_id, company_id, wage, greatest($pay_from, contract_start) AS slip_from,
        least($pay_to, coalesce(contract_end, $pay_to)) AS slip_to FROM employees
      WHERE contract_state = 'open' AND contract_id IS NOT NULL AND contract_start <= $pay_to
        AND (contract_end IS NULL OR contract_end >= $pay_from))
SELECT * FROM ac
