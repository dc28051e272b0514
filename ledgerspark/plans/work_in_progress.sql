-- work in progress: plain-SQL statement of the report.
SELECT id AS job_id, name, partner_id, state, created_at, CAST(date_diff('day', CAST(created_at AS DATE), $as_of) AS INTEGER) AS days_open
FROM jobs WHERE state <> 'completed' AND CAST(created_at AS DATE) BETWEEN $date_from AND $date_to
