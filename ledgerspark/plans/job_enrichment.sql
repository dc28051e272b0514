-- job enrichment: plain-SQL statement of the report.
WITH v AS (SELECT *, nullif(upper(regexp_replace(plate, '[[:space:]]', '', 'g')), '') AS pk FROM vehicles),
j AS (SELECT *, nullif(upper(regexp_replace(vehicle_plate, '[[:space:]]', '', 'g')), '') AS pk FROM jobs),
by_plate AS (SELECT pk, min(id) AS id FROM v GROUP BY pk),
by_vin AS (SELECT vin_sn, min(id) AS id FROM v WHERE vin_sn <> '' GROUP BY vin_sn),
m AS (
  SELECT j.id AS job_id, coalesce(by_plate.id, by_vin.id) AS vehicle_id
  FROM j LEFT JOIN by_plate ON by_plate.pk = j.pk LEFT JOIN by_vin ON by_vin.vin_sn = j.vin_sn
),
c AS (SELECT id AS vehicle_id, max(c.id) AS contract_id, arg_max(c.state, c.id) AS state
      FROM (SELECT id, unnest(contracts) AS c FROM vehicles) GROUP BY id),
ph AS (SELECT job_id, arg_min(phone, id) AS phone FROM desk_lines WHERE kind = 'check_in' AND phone <> '' GROUP BY job_id),
p AS (SELECT phone, min(id) AS id FROM partners WHERE phone <> '' GROUP BY phone)
SELECT m.job_id, m.vehicle_id, c.contract_id,
       CASE WHEN c.contract_id IS NOT NULL THEN CASE WHEN c.state = 'open' THEN 'incontract' ELSE 'outcontract' END END AS contract_status,
       CASE WHEN ph.phone IS NOT NULL THEN p.id ELSE vehicles.partner_id END AS customer_id
FROM m LEFT JOIN c ON c.vehicle_id = m.vehicle_id LEFT JOIN ph ON ph.job_id = m.job_id LEFT JOIN p ON p.phone = ph.phone
LEFT JOIN vehicles ON vehicles.id = m.vehicle_id
