-- expiry alerts: plain-SQL statement of the report.
WITH d AS (SELECT id AS employee_id, 'id_card' AS kind, id_card_expiry AS expiry, 14 AS notice FROM employees WHERE id_card_expiry IS NOT NULL
           UNION ALL SELECT id, 'passport', passport_expiry, 180 FROM employees WHERE passport_expiry IS NOT NULL)
SELECT employee_id, kind, expiry, CAST(date_diff('day', CAST($as_of + INTERVAL 1 DAY AS DATE), expiry) AS INTEGER) AS days_left FROM d
WHERE expiry - INTERVAL (notice) DAY <= $as_of + INTERVAL 1 DAY AND $as_of + INTERVAL 1 DAY <= expiry
