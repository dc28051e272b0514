-- vehicle visits: plain-SQL statement of the report.
WITH k AS (SELECT *, upper(regexp_replace(vehicle_plate, '\s+', '', 'g')) AS plate_key FROM jobs)
SELECT plate_key, count(*) AS job_count, min(created_at) AS first_visit, max(created_at) AS last_visit,
  list_sort(list(DISTINCT partner_id)) AS partners, coalesce(list_sort(list(DISTINCT vin_sn) FILTER (WHERE vin_sn IS NOT NULL)), []) AS vins
FROM k WHERE plate_key IS NOT NULL AND plate_key <> '' GROUP BY plate_key
